"""A keyed table of which a new version rewrites only the parts it touches.

Rows lie in buckets by the hash of their key.  A version writes the buckets that
its changes fall in, then a list that names the version holding each bucket.
The list makes the version count: a try that fails before it leaves the table
as it was, and the same version written again starts from the one before.  With
many more buckets than keys in a batch, a batch writes in proportion to itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.tables import stage
from podium.sources.topics import matching_paths, remove_path

BUCKET = "_bucket"


@dataclass(frozen=True)
class BucketTable:
    """``keys`` decide a row's bucket; ``schema`` is the table's, as DDL."""

    path: str
    keys: tuple[str, ...]
    schema: str
    buckets: int = 256
    written: set[int] = field(default_factory=set, compare=False, repr=False)
    replaced: dict[int, list[str]] = field(default_factory=dict, compare=False, repr=False)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def contents(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The version that holds each bucket, at the newest version (below ``before``)."""
        lists = matching_paths(spark, f"{self.path}/contents/version=*/_SUCCESS")
        versions = [int(path.split("/")[-2].removeprefix("version=")) for path in lists]
        known = [v for v in versions if before is None or v < before]
        if not known:
            return {}
        held = spark.read.schema("bucket int, held long").parquet(f"{self.path}/contents/version={max(known)}")
        return {row.bucket: row.held for row in held.collect()}

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that rows with the table's keys fall in; at most all of them are read."""
        return sorted(row[0] for row in rows.select(self.bucket()).distinct().collect())

    def read(self, spark: SparkSession, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some buckets of it, at the newest version (below ``before``)."""
        held = self.contents(spark, before)
        paths = [self.part(v, b) for b, v in held.items() if buckets is None or b in set(buckets)]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def matching(self, spark: SparkSession, keys: DataFrame, before: int | None = None) -> DataFrame:
        """The rows with the given keys, which are not null; other buckets are not read."""
        return self.read(spark, self.touched(keys), before).join(keys, list(self.keys), "left_semi")

    def part(self, version: int, bucket: int) -> str:
        return f"{self.path}/rows/version={version}/{BUCKET}={bucket}"

    def update(
        self,
        spark: SparkSession,
        changes: DataFrame,
        version: int,
        combine: Callable[[DataFrame], DataFrame],
        also: DataFrame | None = None,
    ) -> list[int]:
        """Write version ``version`` and return the buckets it wrote.

        ``combine`` gets the rows of the touched buckets together with
        ``changes`` and returns what the buckets hold from now on.  ``also`` has
        keys whose rows it gets too.
        """
        staged, held = stage(changes, run_dir(spark, "bucket-changes")), self.contents(spark, version)
        touched = sorted({*self.touched(staged), *(self.touched(also) if also is not None else ())})
        rows = combine(self.read(spark, touched, version).unionByName(staged))
        folder = f"{self.path}/rows/version={version}"
        (
            rows.withColumn(BUCKET, self.bucket())
            .repartition(BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(BUCKET)
            .parquet(folder)
        )
        written = [int(path.rpartition("=")[2]) for path in matching_paths(spark, f"{folder}/{BUCKET}=*")]
        now = {b: v for b, v in held.items() if b not in set(touched)} | dict.fromkeys(written, version)
        listed = spark.createDataFrame(list(now.items()), "bucket int, held long").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.path}/contents/version={version}")
        self.written.add(version)
        # The version before may be read again, so what this one replaced stays until the next.
        for older in [v for v in self.replaced if v < version]:
            for path in self.replaced.pop(older):
                remove_path(spark, path)
        self.replaced[version] = [self.part(held[b], b) for b in touched if held.get(b) in self.written]
        return written
