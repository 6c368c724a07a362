"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    collocations, decontaminate, katz, main_text, mixing, passages, quality, simhash, token_counts, token_files, topk,
)
from podium.session import run_dir
from podium.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(key: Column) -> Column:
    """Fold 0 to 4 of a row, from the CRC-32 of its id as text."""
    return F.crc32(key.cast("string").cast("binary")) % 5


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(), run_dir(spark, "token-count-cache")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighing the sources 5, 2, 1 in turn takes of every document."""
    return mixing.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item."""
    return decontaminate.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen fold 0."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality(documents, labels.filter(fold(F.col("doc_id")) != 0))
    return quality.quality_scores(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what reading them gives back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_path(), path)
    return token_files.read_token_files(spark, path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return passages.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def in_training_fold(doc_id: int) -> bool:
    """Whether the language model learns from a document: all folds but fold 1."""
    return zlib.crc32(str(doc_id).encode()) % 5 != 1


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, from a model that has not seen fold 1."""
    return katz.katz_scores(read_table(spark, folder, "documents"), in_training_fold)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and the like."""
    return main_text.main_texts(read_table(spark, folder, "pages"), main_text.fit_main_text(spark))
