"""Quality by importance resampling: documents that look like good text rather than like the corpus at large.

Two models give every hashed word and word pair a frequency: one in documents known to be good, one in the
whole corpus. A document's weight is the ratio of its likelihoods under both. Adding Gumbel noise to
the log weights and taking the largest sums samples documents by weight without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

# Words, digits included, and runs of punctuation.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
BUCKETS = 1 << 14
PRIOR = 100


def ngram_buckets(text: bytes) -> np.ndarray:
    """A bucket for each token and each pair of neighbouring tokens."""
    words = TOKEN.findall(text)
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
    return (np.concatenate((one, two)) % np.uint64(BUCKETS)).astype(np.int64)


def _bytes(value: pa.Scalar) -> bytes:
    return value.as_buffer().to_pybytes() if value.is_valid else b""


def log_ratios(docs: DataFrame, good: set[int]) -> np.ndarray:
    """For each bucket, the log of its frequency in the ``good`` documents over that in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = np.bincount(ngram_buckets(_bytes(text)), minlength=BUCKETS)
                counts[0] += found
                if doc_id in good:
                    counts[1] += found
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])], ["bucket", "every", "good"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "bucket long, every long, good long")
    rows = counted.groupBy("bucket").agg(F.sum("every"), F.sum("good")).collect()  # one row per bucket at most
    every, among_good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, n_good in rows:
        every[bucket], among_good[bucket] = n, n_good
    # What the good documents would have of each bucket if they were like the rest. The prior keeps rare buckets at 0.
    expected = every * (among_good.sum() / max(every.sum(), 1))
    return np.log((among_good + PRIOR) / (expected + PRIOR))


def _gumbel(*columns: str | Column, seed: int) -> Column:
    """Gumbel noise that depends on the columns' values alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / 2.0**53
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the column ``value``, by counting in ever smaller ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while True:
        width = (high - low) / 1000
        if not width or low + width == low:
            return low
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(999))
        inside = values.filter(F.col("value").between(low, high)).groupBy(place.alias("place"))
        for row in sorted(inside.agg(F.count("*").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high")).collect(), reverse=True):
            if row["rows"] >= k:
                break
            k -= row["rows"]
        low, high = row["low"], row["high"]
        if k == row["rows"]:
            return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good documents (above) from bad ones with the fewest errors, in the middle of its gap."""
    order = weights.argsort(kind="stable")
    weights, good = weights[order], good[order]
    errors = np.concatenate(([(~good).sum()], (~good).sum() + np.cumsum(np.where(good, 1, -1))))
    errors[1:-1][weights[1:] == weights[:-1]] = len(good)  # equal weights can't be parted
    edges = np.concatenate(([-np.inf], (weights[1:] + weights[:-1]) / 2, [np.inf]))
    return float(edges[errors.argmin()])


def resample(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 11, keep_text: bool = False) -> DataFrame:
    """Which documents a sample of good text takes.

    ``labels`` (``doc_id``, ``quality`` 0 or 1, maybe ``toxic`` 0 or 1) says which documents are good, toxic ones never; at most ``max_labels`` of them,
    chosen by a hash of the id. Half of the good ones make the good model. The others, with the bad ones, set
    the sample's size: the number of documents with a log weight above the one that best parts them.
    All documents count for the corpus model and all are weighed.

    Returns for each input row ``doc`` (a struct of the columns other than ``text``), ``text`` if asked for,
    ``log_weight`` and ``kept``. A null text counts as empty and weighs 0. Rows with a null label are left
    out; without good and bad labels every document is kept. Repeated rows are kept or go together.
    """
    if "toxic" in labels.columns:
        labels = labels.withColumn("quality", F.when(F.col("toxic") > 0, 0).otherwise(F.col("quality")))
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = {r["doc_id"]: int(r["quality"]) for r in known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels).collect()}
    good = [i for i, quality in known.items() if quality]
    model = set(good[::2])
    ratios = log_ratios(docs, model) if good else np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = pa.array([float(ratios[ngram_buckets(_bytes(t))].sum()) for t in batch.column("text")], pa.float64())
            kept = batch if keep_text else batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, weights], [*kept.schema.names, "log_weight"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"), F.xxhash64("text").alias("order"), "text")
    columns = f"doc {rows.schema['doc'].dataType.simpleString()}, order long, {'text string, ' * keep_text}log_weight double"
    weighed = saved(rows.mapInArrow(weigh, columns), "weights")
    sampled = weighed.withColumn("value", F.col("log_weight") + _gumbel("doc.doc_id", "order", seed=seed)).drop("order")
    if len(good) < 2 or len(good) == len(known):
        return sampled.drop("value").withColumn("kept", F.lit(True))

    chosen = docs.sparkSession.createDataFrame([(i, quality) for i, quality in known.items() if i not in model], "doc_id long, quality long")
    labelled = weighed.select("doc.doc_id", "log_weight").join(chosen, "doc_id").dropDuplicates(["doc_id"]).toPandas()
    cut = best_cut(labelled["log_weight"].to_numpy(), labelled["quality"].to_numpy() > 0)
    size = weighed.filter(F.col("log_weight") > cut).count()
    least = kth_largest(sampled.select("value"), size) if size else float("inf")
    return sampled.withColumn("kept", F.col("value") >= least).drop("value")
