"""Copy remote CSV extracts into the landing folder.

A manifest of ``(table, url)`` rows is spread over tasks; each task streams
its files to the landing folder under a temporary name and renames them
when complete, so a retried or failed task never leaves a partial file
under the final name.  Any status other than 200 fails the task, and after
Spark's retries the job, so the caller sees the error.  The landing folder
must be a path every executor can write (a shared mount).
"""

from __future__ import annotations

import os
import shutil
import urllib.request
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from podium.session import ship_by_value

INGEST_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("url", StringType(), False),
        StructField("path", StringType(), False),
        StructField("bytes", LongType(), False),
    ]
)

CHUNK = 1 << 20


def mounted_path(folder: str) -> str:
    """The path of a folder that is mounted on every executor.

    Downloads are written as ordinary files, so a folder in a store that only
    Spark reaches is refused.
    """
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"downloads need a folder mounted on all executors, not {folder}")
    return parts.path


def fetch(url: str, target: str, timeout: float) -> int:
    """Stream one URL to ``target``; raises on any status but 200."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        status = getattr(response, "status", None)
        if urlparse(url).scheme not in ("file", "") and status != 200:
            raise RuntimeError(f"download of {url} failed with status {status}")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        partial = f"{target}.part-{uuid.uuid4().hex}"
        with open(partial, "wb") as out:
            shutil.copyfileobj(response, out, CHUNK)
        size = os.path.getsize(partial)
        os.replace(partial, target)
        return size


def _fetch_partition(landing_dir: str, timeout: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for table, url in zip(frame["table"], frame["url"]):
                name = os.path.basename(urlparse(url).path) or f"{table}.csv"
                target = os.path.join(landing_dir, table, name)
                rows.append((table, url, target, fetch(url, target, timeout)))
            yield pd.DataFrame(rows, columns=["table", "url", "path", "bytes"])

    return run


def remote_ingest(
    spark: SparkSession,
    manifest: DataFrame,
    landing_dir: str,
    report_path: str,
    timeout: float = 300.0,
) -> DataFrame:
    """Download every ``(table, url)`` of the manifest into ``<landing_dir>/<table>/``.

    The ``(table, url, path, bytes)`` row of each file is written to
    ``report_path`` by the same job that downloads, and the returned
    DataFrame reads that report, so later actions do not download again.
    """
    ship_by_value(__name__)
    landing_dir = mounted_path(landing_dir)
    files = manifest.select("table", "url").distinct()
    spread = files.repartition(max(1, spark.sparkContext.defaultParallelism), "url")
    landed = spread.mapInPandas(_fetch_partition(landing_dir, timeout), INGEST_SCHEMA)
    landed.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)
