"""Quality rules: fixed limits on text statistics, then boosted trees over the same statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import trees
from tidemark.llm.storage import saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_exclamations")
# Features of the trees, with the direction in which quality may move as each grows (0: either).
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1, "upper-case words": -1, "exclamations": -1}


def statistics(text: str) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS``."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        sum(map(str.isupper, words)),
        text.count("!"),
    )


def _repeated_words(words: list[str], window: int = 3) -> int:
    """Words in windows of three that occur twice or more."""
    if len(words) <= window:
        return 0
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(known) + ids[1:]
    if len(known) < 1 << 20:
        runs = pairs[:-1] * len(known) + ids[2:]
    else:
        runs = np.unique(pairs, return_inverse=True)[1][:-1] * len(known) + ids[2:]
    order = runs.argsort(kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(len(words), bool)
    for start in (order[1:][same], order[:-1][same]):
        for n in range(window):
            found[start + n] = True
    return int(found.sum())


def features(numbers: np.ndarray) -> np.ndarray:
    """The trees' features from rows of statistics."""
    words, chars, symbols, dup_lines, repeated, lines, upper, exclamations = numbers.astype(float).T
    some = np.maximum(words, 1)
    return np.stack([words, chars / some, symbols / some, dup_lines / np.maximum(lines, 1), repeated / some, upper / some, exclamations / some], axis=1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py() or "") for t in batch.column("text")], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T.copy())], ["doc_id", *STATISTICS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, " + ", ".join(f"{s} long" for s in STATISTICS))


def judge_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """Which documents to keep: those that pass the fixed limits and that the trees find more likely good than bad.

    A document fails the limits with fewer than 50 words, or if over half of its words stand in
    three-word windows that it repeats. The trees learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), at
    most ``max_labels`` of them, chosen by a hash of the id. Rows with a null label are left out. Without labels of
    both kinds, the limits alone decide.

    Returns ``doc_id``, the statistics, ``base_failed`` and ``kept``, one row per input row.
    """
    measured = saved(document_statistics(docs), "statistics")
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    sample = measured.dropDuplicates(["doc_id"]).join(chosen, "doc_id").select(*STATISTICS, "quality").toPandas()
    good = sample["quality"].to_numpy(float)
    model = trees.fit(features(sample[list(STATISTICS)].to_numpy()), good, list(FEATURES.values())) if len(set(good)) == 2 else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.stack([batch.column(s).to_numpy() for s in STATISTICS], axis=1)
            words, repeated = numbers[:, 0], numbers[:, STATISTICS.index("n_repeat_words")]
            failed = (words < 50) | (100 * repeated > 50 * words)
            kept = ~failed & (trees.score(model, features(numbers)) > 0) if model else ~failed
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), pa.array(kept)], [*batch.schema.names, "base_failed", "kept"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema)
    return measured.mapInArrow(judge, f"{columns}, base_failed boolean, kept boolean")
