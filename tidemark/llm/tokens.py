"""Token counts of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024) -> DataFrame:
    """Each document's size in UTF-8 bytes and in tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``max_tokens``), one row per input
    row, repeated rows included. A null text counts as empty: no bytes, no tokens. Only lengths
    leave the workers. Texts reach them in record batches that Spark bounds by bytes, and a long
    text is encoded part by part.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            counts = [len(enc.encode(t.as_py())) // 4 if t.is_valid else 0 for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
