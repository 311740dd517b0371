"""The text rules, checked against straightforward Python versions on generated strings.

All strings here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import from_text, lenient_date_from_text


def python_lenient_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", text):
        return None
    try:
        return dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def python_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def python_timestamp(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def generated_texts(n=400, seed=11):
    rng = random.Random(seed)
    out = [None, "", " ", "NA", "NaN", "unknown", "2024-02-29", "2023-02-29", "2024-13-01", "0001-01-01"]
    for _ in range(n):
        kind = rng.randrange(6)
        y, m, d = rng.randrange(1990, 2030), rng.randrange(0, 14), rng.randrange(0, 33)
        if kind == 0:
            out.append(f"{y:04d}-{m:02d}-{d:02d}")
        elif kind == 1:
            out.append(f"{y:04d}-{m:02d}-{d:02d} {rng.randrange(0, 25):02d}:{rng.randrange(0, 61):02d}:{rng.randrange(0, 61):02d}")
        elif kind == 2:
            out.append(f"{m:02d}/{d:02d}/{y:04d}")
        elif kind == 3:
            out.append(str(rng.randrange(-3_000_000_000, 3_000_000_000)))
        elif kind == 4:
            out.append(f"{rng.randrange(-100, 100)}.{rng.randrange(0, 10)}")
        else:
            out.append(f"{y:04d}-{m}-{d}")
    return out


def test_text_rules_match_python(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        lenient_date_from_text(F.col("t")).alias("d"),
        from_text(F.col("t"), T.IntegerType()).alias("i"),
        from_text(F.col("t"), T.TimestampNTZType()).alias("ts"),
    ).collect()
    for r in rows:
        assert r["d"] == python_lenient_date(r["t"]), r["t"]
        assert r["i"] == python_int(r["t"]), r["t"]
        assert r["ts"] == python_timestamp(r["t"]), r["t"]
