"""From raw documents to token files: the corpus pipeline.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, with their columns; the last one returns what the token files hold.
``run`` writes every stage's result as Parquet in the shared folder and hands
the written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm import decontaminate, mixing, quality, simhash, token_files
from podium.llm.frames import staged
from podium.llm.queries import QUALITY_THRESHOLD, tokenizer_path
from podium.session import run_dir
from podium.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.good_documents(docs, model, QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take and repeat documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files and report their positions in them."""
    path = run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, tokenizer_path(), path)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
