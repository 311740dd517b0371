"""Document fingerprints: the k smallest hashes of a text's word shingles.

The sketch of two parts together is made from their sketches alone, so sketches merge in any order.
From two sketches follow estimates of how alike their texts are, how much of one is in the other,
and how many different shingles each has. All are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SIZE = 128
BUCKET_ROWS = 500
# Quantiles of the ids that the driver holds at most.
RANGES = 1024


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Hashes of all runs of ``words`` words; of the whole text if it has fewer; none without a word."""

    def of(found: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(found) - words), lambda i: F.xxhash64(*(F.get(found, i + n) for n in range(words)))
        )
        return F.when(F.size(found) >= words, runs).when(F.size(found) > 0, F.array(F.xxhash64(found))).otherwise(F.array().cast("array<bigint>"))

    hashed = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    # A one-element array binds the word hashes to a name, so that they are computed once.
    return F.transform(F.array(hashed), of)[0]


def sketch(text: Column, size: int = SIZE, words: int = 5) -> Column:
    """The ``size`` smallest different shingle hashes, in order."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, words))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have: 1 for two empty texts."""
    together = merge(a, b, size)
    shared = F.size(F.array_intersect(together, F.array_intersect(a, b)))
    return F.when(F.size(together) == 0, 1.0).otherwise(shared / F.size(together))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has: 1 if the first has none."""
    alike = resemblance(a, b, size)
    both = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def id_buckets(docs: DataFrame) -> Column:
    """A number for each ``doc_id`` that never falls as ids rise; about ``BUCKET_ROWS`` rows share one, however ids are spread.

    Ranges between approximate quantiles hold equally many rows. In a table too large for that many quantiles, each
    range is cut further into equally wide parts. Null ids come last.
    """
    low, high, rows = docs.agg(F.min("doc_id").cast("double"), F.max("doc_id").cast("double"), F.count("*")).first()
    if low is None or low == high:
        return F.when(F.col("doc_id").isNull(), 1).otherwise(0).cast("long")
    ranges = min(RANGES, -(-rows // BUCKET_ROWS))
    inner = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    edges = sorted({low, *inner, high})
    parts = -(-rows // (BUCKET_ROWS * ranges))
    ids = F.col("doc_id").cast("double")
    # Halving the candidates finds an id's range in a few steps of plain arithmetic.
    at, step = F.lit(0), 1 << (len(edges) - 1).bit_length()
    held = F.lit([*edges[:-1], *[float("inf")] * (2 * step - len(edges) + 1)])

    def onward(by: int):
        return lambda x: F.when(ids >= F.get(held, x + by), x + by).otherwise(x)

    while step := step // 2:
        at = F.transform(F.array(at), onward(step))[0]
    inside = F.transform(F.array(at), lambda x: x * parts + F.least(F.lit(parts - 1), F.floor((ids - F.get(held, x)) / (F.get(F.lit(edges), x + 1) - F.get(held, x)) * parts)))[0]
    return F.coalesce(inside, F.lit(len(edges) * parts)).cast("long")


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Deals documents, in order of ``doc_id``, into small buckets, each ending in a copy of the next one's first row.

    Returns ``bucket, borrowed, doc_id, text, text_hash`` and the window that orders a bucket: ``lead`` over it sees the next
    document everywhere, after the last one the first. Null ids come last; equal ids stand in
    order of their texts' hashes. Drop rows that are ``borrowed`` afterwards.
    """
    rows = docs.select(id_buckets(docs).alias("bucket"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = rows.groupBy("bucket").agg(F.min("doc_id").alias("first_id")).withColumn("stretch", F.floor(F.col("bucket") / RANGES))
    # The bucket before each: within a stretch of buckets, else the last one of the stretch before, else the last of all.
    stretches = firsts.groupBy("stretch").agg(F.max("bucket").alias("last"))
    last = F.coalesce(F.lag("last").over(Window.orderBy("stretch")), F.max("last").over(Window.partitionBy()))
    stretches = stretches.select("stretch", last.alias("last_before"))
    before = F.coalesce(F.lag("bucket").over(Window.partitionBy("stretch").orderBy("bucket")), F.col("last_before"))
    firsts = firsts.join(stretches, "stretch").select("first_id", before.alias("before"))
    found = rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    own = F.struct("bucket", F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("borrowed"))
    places = F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("place")
    placed = found.select(places, "doc_id", "text").select("place.*", "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    in_bucket = Window.partitionBy("bucket").orderBy("borrowed", F.col("doc_id").asc_nulls_last(), "text_hash")
    return placed, in_bucket


def edited_likeness(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edit replaces the last quarter of a text's characters by the first ones of the next
    document. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next`` for
    each input row; the last two are the resemblance to the edited text and to the next document. A
    null text counts as empty. An only document is its own next one.
    """
    placed, in_bucket = with_next(docs)
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter)
    edits = (
        placed.withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("following", F.lead("text").over(in_bucket))
        .withColumn("edited", F.concat(kept, F.substring("following", F.lit(1), quarter)))
        .withColumn("own", sketch(F.col("text"), size))
        .drop("text", "following")
        .withColumn("next", F.lead("own").over(in_bucket))
        .filter("not borrowed")
        .withColumn("changed", sketch(F.col("edited"), size))
    )
    return edits.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed"), size).alias("near_edited"),
        resemblance(F.col("own"), F.col("next"), size).alias("near_next"),
    )
