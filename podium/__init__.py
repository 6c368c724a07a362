"""podium: athlete results analytics on Spark.

Two families of jobs share one set of DataFrame operators:

* the lake refresh, which parses landed CSV extracts into bronze Parquet,
  cleans and deduplicates them into silver, and averages athlete height and
  weight per sport, medal, sex and country into gold;
* the topic enrichment, which replays result rows as JSON messages, decodes
  them, joins them to athletes with usable measures and publishes per-group
  averages to a topic and a table, in batch or with Structured Streaming.

Around them sit profiling, reconciliation and reporting queries over the same
tables.  Everything is expressed with the DataFrame API so that Catalyst and
adaptive query execution plan the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
