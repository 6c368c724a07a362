"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet table per name (``athlete_bio.parquet``,
``athlete_event_results.parquet``, ``result_messages.parquet`` for the
results topic as read from the broker, ``landing_csv.parquet`` for the lines
of the landed extracts, ``aggregated_history.parquet`` for the aggregate
table).  Jobs that write layers or sinks put them in a fresh folder under
``spark.checkpoint.dir`` and return DataFrames over what they wrote.
"""
