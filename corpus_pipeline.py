"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before left, and the folder of input tables.
All but the last return documents with the same columns. ``run`` writes every stage's result to
the shared work folder and hands on what it reads from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, repeats, resampling, simhash, toxicity
from tidemark.llm.encoding import default_tokenizer
from tidemark.llm.storage import saved
from tidemark.session import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a sample of good text takes and that aren't toxic; the others go."""
    labels = read_table(spark, sf_dir, "labels")
    sampled = resampling.resample(toxicity.drop_toxic(docs, labels), labels, keep_text=True).filter("kept")
    return sampled.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that also stand elsewhere; ``n_chars`` follows the text.

    Documents of which nothing but white space is left go.
    """
    cut = repeats.remove_repeats(docs, length=51, gram=16, in_words=True, as_text=True).filter((F.size("removed") == 0) | F.col("kept").rlike(r"\S"))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048, one row per piece of a document."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_text),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
