"""Column-level operators: required-column filter, projections, rewrites."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def filter_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL.

    NaN, empty and non-numeric text pass; unlike ``na.drop`` this keeps NaN.
    The predicate is pushed down to Parquet and JDBC scans.
    """
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return df.where(condition)


def map_string_columns(
    df: DataFrame,
    fn: Callable[[Column], Column],
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Apply ``fn`` to every top-level string column in one projection.

    Names and column order stay.  ``fn`` may be a native expression builder
    or a caller's ``udf``/``pandas_udf``; a native one keeps the projection
    inside whole-stage codegen.
    """
    skip = set(exclude)
    projected = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType) and field.name not in skip:
            column = fn(column)
        projected.append(column.alias(field.name))
    return df.select(*projected)


def struct_flatten(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    return df.select(f"{column}.*")


def project_qualified(columns: Iterable[str]) -> list[Column]:
    """Qualified column references for the projection after a join.

    ``columns`` are ``alias.name`` strings, so a name both join sides carry
    (such as ``country_noc``) is taken from the side the caller picks.
    """
    refs = []
    for qualified in columns:
        _, name = qualified.split(".", 1)
        refs.append(F.col(qualified).alias(name))
    return refs


def preview_rows(df: DataFrame, n: int = 10, order_by: Iterable[str] | None = None) -> DataFrame:
    """A few rows for inspection.

    Without ``order_by`` any ``n`` rows come back (the scan stops early);
    with a unique ordering key the preview repeats from run to run, at the
    cost of a distributed top-``n``.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
