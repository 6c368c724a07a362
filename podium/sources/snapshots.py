"""A keyed table kept as versioned Parquet snapshots.

Plain Parquet has no MERGE.  This table stores one full snapshot per
version in a ``version=<n>`` partition.  Merging rows for version ``n``
reads the newest version below ``n``, replaces the rows whose keys match
(NULL keys compare equal) and writes folder ``n`` anew, so re-running the merge
of version ``n`` after a failure writes the same snapshot again.  A version
counts once its write has left its success marker; readers take the newest.

This suits tables with one row per group, such as running averages; a
table-format library with MERGE INTO (Delta Lake, Iceberg) would replace it
where one is installed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.topics import matching_paths, remove_path

VERSION = "version"


@dataclass(frozen=True)
class VersionedTable:
    path: str
    keys: tuple[str, ...]
    retain: int = 2
    written: list[int] = field(default_factory=list, compare=False, repr=False)

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions, oldest first."""
        committed = matching_paths(spark, f"{self.path}/{VERSION}=*/_SUCCESS")
        return sorted(int(path.split("/")[-2].removeprefix(f"{VERSION}=")) for path in committed)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The snapshot at ``version`` (default: newest), or None when there is none."""
        versions = self.versions(spark)
        if version is None:
            version = versions[-1] if versions else None
        if version is None or version not in versions:
            return None
        return spark.read.parquet(f"{self.path}/{VERSION}={version}")

    def before(self, spark: SparkSession, version: int) -> DataFrame | None:
        """The newest snapshot earlier than ``version``, or None."""
        earlier = [v for v in self.versions(spark) if v < version]
        return self.read(spark, earlier[-1]) if earlier else None

    def merge(self, spark: SparkSession, rows: DataFrame, version: int) -> None:
        """Write version ``version``: the newest earlier snapshot with ``rows`` upserted by key."""
        previous = self.before(spark, version)
        merged = rows
        if previous is not None:
            condition = None
            for key in self.keys:
                match = previous[key].eqNullSafe(rows[key])
                condition = match if condition is None else condition & match
            kept = previous.join(rows, condition, "left_anti")
            merged = kept.unionByName(rows.select(*previous.columns))
        self.replace(spark, merged, version)

    def replace(self, spark: SparkSession, rows: DataFrame, version: int) -> None:
        """Write ``rows``, which may be none, as the whole table at version ``version``."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}")
        if version not in self.written:
            self.written.append(version)
        self._drop_old(spark)

    def _drop_old(self, spark: SparkSession) -> None:
        """Remove versions this object wrote that are older than the newest ``retain``."""
        keep = set(sorted(self.versions(spark))[-self.retain :])
        for version in [v for v in self.written if v not in keep]:
            remove_path(spark, f"{self.path}/{VERSION}={version}")
            self.written.remove(version)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the largest ``order`` value for each key (NULL keys equal), as a grouped max."""
    others = [c for c in df.columns if c not in keys and c != order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*others, order]])
