"""Ready-to-run corpus jobs: each takes a session and a folder of input tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import licenses, minhash, mixing, negatives, packing, quality, ranking, repeats, resampling, simhash, sketches, tokens, urls
from tidemark.llm.encoding import default_tokenizer
from tidemark.session import read_table


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once.

    The checksum is that of the remaining bytes. In ``kept_text`` a replacement character stands for a character that was cut in two.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs)
    return cut.select(
        "doc.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and the group it links to at 4 or fewer differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix with source weights 5, 2, 1 and 1.5 times the corpus's size."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


# Whole domains, and sections of them, that are decided before the vocabulary is asked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def edited_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, that of an edited copy, and how alike it is to that copy and to the next document."""
    return sketches.edited_likeness(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log weight as good text against the corpus at large, and whether the sample takes it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resampling.resample(docs, read_table(spark, tables_dir, "labels")).select("doc.doc_id", "log_weight", "kept")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five nearest of the same label.

    Every seventh row counts under the next label, which puts close neighbours of other labels among the rows.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.select("vec_id", "embedding", label.alias("label")), "vec_id % 100 = 0")


def shared_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of different four-word shingles and the group it links to by sharing 80 percent of them."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranking.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
