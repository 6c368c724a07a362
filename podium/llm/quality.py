"""Quality scores from compression.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text that is like the good ones takes fewer bytes with
the first.  The difference of the two compressed sizes, relative to the text's,
becomes a probability by a logistic fit on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import map_batches, one_by_one, whole_text, worker_model

# Labelled texts of each class that the fit reads at most: half build the
# dictionary, half calibrate.  Scoring has no such bound.
TEXTS_PER_CLASS = 5000
# Whole texts are cut into pieces of so many characters; each dictionary is built
# from so many pieces at most, wherever in their texts they lie.
PIECE_CHARS = 4000
PIECES_PER_CLASS = 2500
DICTIONARY_BYTES = 1_000_000
LEVEL = 3
# Added to every length, so that a few bytes more or less don't decide short texts.
LEAST_BYTES = 400


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the samples, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if not content:
        return zstandard.ZstdCompressor(**options)
    prepared = zstandard.ZstdCompressionDict(content)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=prepared, **options)


class SizeDifference:
    """Bytes that the good dictionary saves over the bad one, per byte of a text."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = compressor(good), compressor(bad)

    def __call__(self, text: str) -> float:
        raw = text.encode("utf-8")
        if not raw:
            return 0.0
        return (len(self.bad.compress(raw)) - len(self.good.compress(raw))) / (len(raw) + LEAST_BYTES)


def differences(texts: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``difference`` to (key, text) rows and drop the text."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        difference = worker_model(SizeDifference, shared.value.good, shared.value.bad)
        for batch in batches:
            values = [difference(t) for t in one_by_one(batch.column("text"))]
            yield {"key": batch.column("key"), "difference": pa.array(values, pa.float64())}

    return map_batches(texts.select("key", "text"), measure, "key long, difference double")


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the best logistic curve, by damped Newton steps."""
    scale = float(x.std()) or 1.0
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0] / scale), float(weights[1])


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> QualityModel:
    """Fit the model on at most ``per_class`` labelled texts of each class.

    The sample is the labelled ids with the smallest hashes, the same on every
    run, and so are the pieces of their texts that build the dictionaries.  Labels other than 0 and 1 and labels without a document are passed
    over.  Without labels of both classes every text scores one half.
    """
    known = labels.select(F.col("doc_id").alias("key"), F.col("quality").cast("int").alias("label"))
    order = F.xxhash64(F.lit(5), "key")
    chosen = known.filter("label = 1").orderBy(order).limit(per_class).unionByName(
        known.filter("label = 0").orderBy(order).limit(per_class)
    )
    texts = (
        documents.select(F.col("doc_id").alias("key"), whole_text().alias("text"))
        .join(F.broadcast(chosen), "key")
        .withColumn("half", F.pmod(F.xxhash64(F.lit(6), "key"), F.lit(2)))
    )
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    cuts = texts.filter("half = 0").select("label", "key", F.posexplode(cut).alias("place", "piece"))
    drawn = F.xxhash64(F.lit(7), "key", "place")
    pieces = (
        cuts.filter("label = 1").orderBy(drawn).limit(PIECES_PER_CLASS)
        .unionByName(cuts.filter("label = 0").orderBy(drawn).limit(PIECES_PER_CLASS))
        .select("label", "piece")
        .toPandas()
    )
    samples = {k: sorted(t.encode("utf-8") for t in pieces["piece"][pieces["label"] == k]) for k in (0, 1)}
    if not samples[0] or not samples[1]:
        return QualityModel(b"", b"")
    model = QualityModel(dictionary(samples[1]), dictionary(samples[0]))
    measured = differences(texts.filter("half = 1"), model).join(F.broadcast(chosen), "key").toPandas()
    if measured["label"].nunique() < 2:
        return model
    # Every class counts as often as among the labels, not as in the sample.
    slope, offset = logistic(measured["difference"].to_numpy(), measured["label"].to_numpy(float))
    shares = known.groupBy("label").count().toPandas().set_index("label")["count"]
    sampled = measured["label"].value_counts()
    offset += float(np.log(shares[1] / shares[0]) - np.log(sampled[1] / sampled[0]))
    return QualityModel(model.good, model.bad, slope, offset)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text.

    One row per input row; null texts count as empty, and empty texts get the
    score of an even size difference.  No other column is read.
    """
    scored = differences(documents.select(F.col("doc_id").alias("key"), whole_text().alias("text")), model)
    curve = 1 / (1 + F.exp(-(F.col("difference") * model.slope + model.offset)))
    return scored.select(F.col("key").alias("doc_id"), curve.alias("score"))


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    logit = float(np.log(threshold / (1 - threshold)))

    slope, offset = model.slope, model.offset

    def keep(batches):
        difference = worker_model(SizeDifference, shared.value.good, shared.value.bad)
        for batch in batches:
            fits = [difference(t or "") * slope + offset >= logit for t in one_by_one(batch.column("text"))]
            yield batch.filter(pa.array(fits, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
