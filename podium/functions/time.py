"""Processing-time stamps.

A run takes one instant, cut to milliseconds (the precision JSON messages
keep), and stamps it as a literal, so every sink of the run gets the same
value.  Streaming jobs use ``current_timestamp()`` instead, which Structured
Streaming fixes per micro-batch and restores when a batch is replayed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_literal(at: datetime | None = None) -> Column:
    """A timestamp literal for one run, cut to milliseconds."""
    at = at or datetime.now(timezone.utc)
    at = at.replace(microsecond=(at.microsecond // 1000) * 1000)
    return F.lit(at).cast("timestamp")


def stamp_time(df: DataFrame, name: str, at: datetime | None = None) -> DataFrame:
    """Add a processing-time column holding one value for every row."""
    return df.withColumn(name, as_of_literal(at))
