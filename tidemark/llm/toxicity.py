"""Leaving out toxic text by the words that give it away.

Insults are few among a text's words, so they hardly move a score that sums over all of them. Here the
most telling word alone decides: labels show how much more often each word stands in toxic documents
than in others, and labelled documents that weren't counted say from where on a word is too telling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.resampling import best_cut
from tidemark.llm.storage import saved

MAX_WORDS = 10_000


def _words(text: Column) -> Column:
    """The text's different words in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def toxic_words(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> list[str]:
    """Words that give toxic documents away, the ``MAX_WORDS`` most common of them at most.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) says which documents are toxic; at most ``max_labels`` of them count, chosen by
    a hash of the id. Half of them show how telling each word is, the others from where on a word gives a text away.
    """
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled = docs.select("doc_id", "text").join(known, "doc_id").dropDuplicates(["doc_id"])
    counted = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    labelled = saved(labelled.select("doc_id", "toxic", counted.alias("counted"), _words(F.col("text")).alias("words")), "toxic-labels")

    words = labelled.filter("counted").select("toxic", F.explode("words").alias("word")).groupBy("word")
    words = words.agg(F.count_if("toxic").alias("toxic_docs"), F.count_if(~F.col("toxic")).alias("other_docs"))
    words = words.filter("toxic_docs > 1").select("word", "toxic_docs", ((F.col("toxic_docs") + 1) / (F.col("other_docs") + 1)).alias("telling"))
    words = saved(words, "telling-words")

    others = labelled.filter("not counted").select("doc_id", "toxic", F.explode_outer("words").alias("word")).join(words, "word", "left")
    # One row for each labelled document.
    others = others.groupBy("doc_id", "toxic").agg(F.coalesce(F.max("telling"), F.lit(0.0)).alias("telling")).toPandas()
    if others["toxic"].nunique() < 2:
        return []
    least = -best_cut(-others["telling"].to_numpy(), ~others["toxic"].to_numpy(bool))
    found = words.filter(F.col("telling") > max(least, 1.0)).orderBy(F.desc("toxic_docs"), "word").limit(MAX_WORDS)
    return [r["word"] for r in found.collect()]


def drop_toxic(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """The documents without a word that gives toxic text away; all if the labels don't tell any."""
    words = toxic_words(docs, labels, max_labels) if "toxic" in labels.columns else []
    if not words:
        return docs
    return docs.filter(~F.arrays_overlap(_words(F.coalesce("text", F.lit(""))), F.array(*map(F.lit, words))))
