"""Sentinels and NaN as NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentinel_to_null(col: Column, sentinel: str = "nan") -> Column:
    """Turn one exact text (by default 'nan') into NULL; 'NaN' and '' stay."""
    return F.nullif(col, F.lit(sentinel))


def nan_to_null(col: Column) -> Column:
    """Turn a floating NaN into NULL (applied after averaging)."""
    return F.when(~F.isnan(col), col)
