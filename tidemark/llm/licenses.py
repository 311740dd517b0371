"""Finding license notices in documents.

Notices are whole license texts, standard headers, identifier lines and the short phrases that name
a license ("licensed under the MIT license"). They are compared by their word shingles. A document is
read in overlapping windows about as long as a notice, and both get MinHash values. A window that
agrees with a notice in any value (a band of one row each) is a candidate, and the exact share of the
notice's shingles in the window decides.
Windows step by a quarter of the notice's length, so some window holds a whole notice with at most a
quarter of other shingles: a resemblance of 0.8 or more, and a chance of 0.2 ** 8 to miss it with
eight bands. At the least containment that counts for long notices, 0.6, the chance is about 0.01.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sketches import shingle_hashes

# License texts and standard headers, under their SPDX names.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
     use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
     Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
     be included in all copies or substantial portions of the Software."""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
     provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
     following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
     COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
     products derived from this software without specific prior written permission."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
     the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
     or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
     CONDITIONS OF ANY KIND, either express or implied."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at"""),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
     use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial
     or non-commercial, and by any means."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
     and redistribute it freely, subject to the following restrictions"""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
     accompanying documentation covered by this license"""),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed."),
]
# The ways in which licenses are named after "under".
NAMES = {
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License Version 1.0"],
    "Zlib": ["zlib License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License Version 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License Version 1.1"],
    "CC0-1.0": ["Creative Commons CC0 1.0", "Creative Commons Zero v1.0"],
}
_GNU = {"GPL": ("", ("1", "2", "3")), "LGPL": ("Lesser ", ("2.1", "3")), "AGPL": ("Affero ", ("3",)), "GFDL": ("Free Documentation", ("1.1", "1.2", "1.3"))}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _notices() -> list[tuple[str, str]]:
    """Texts and headers, and for every license its identifier line and the phrases that name it."""
    names = {license: list(called) for license, called in NAMES.items()}
    for short, (kind, versions) in _GNU.items():
        full = f"GNU {kind} License" if short == "GFDL" else f"GNU {kind}General Public License"
        for v in versions:
            license = f"{short}-{v if '.' in v else v + '.0'}"
            names[license] = [f"{called} {mark}{v}" for called in (full, short, f"GNU {short}") for mark in ("version ", "v", "")]
    for short, full in _CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"CC-{short}-{v}", f"Creative Commons {full} {v}"]
    lines = [(license, f"SPDX-License-Identifier: {license}{end}") for license in [*names, "Unlicense", "WTFPL"]
             for end in (("", "-only", "-or-later") if "GPL" in license or "GFDL" in license else ("",))]
    phrases = [(license, called if license.startswith("CC") else f"under the {called}") for license, all_called in names.items() for called in all_called]
    return [*TEXTS, *lines, *phrases]


NOTICES = _notices()
BANDS = 8
LONG = 12
_FIRST_WORDS = "mit mit-x11 expat isc 2-clause 3-clause bsd simplified new modified apache apache-20 mozilla mpl eclipse boost zlib artistic sil gnu gpl lgpl agpl gfdl".split()


def _normal(text: Column) -> Column:
    """Lower case, without punctuation that notices are set with in different ways, and without the marks of code comments.

    Phrases that name a license all begin with "under the terms of the" afterwards, which makes the
    shortest of them long enough for a shingle, and a GNU license's version follows its name.
    """
    plain = F.translate(F.lower(text), "/.,;:()\"'*#", "-")
    named = rf"\bunder\s+(?:the\s+terms\s+of\s+)?(?:the\s+|an?\s+)?(?=(?:{'|'.join(_FIRST_WORDS)})\s)"
    unnamed = r"\bspdx-license-identifier\s+|\b(?=cc[\s-]by\b|creative\s+commons\s+(?:attribution|cc0|zero))"
    begun = F.regexp_replace(plain, f"{named}|{unnamed}", "under the terms of the ")
    return F.regexp_replace(begun, r"(?<=\blicense)\s+as\s+published\s+by\s+the\s+free\s+software\s+foundation\s+(?:either\s+)?(?=version\b)", " ")


def _min_hash(hashes: Column, flip: Column) -> Column:
    """The smallest hash under a band's own order of all hashes."""
    return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(flip)))


def license_notices(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, least: float = 0.6, words: int = 5) -> DataFrame:
    """Licenses whose notices documents contain: ``doc_id, license, containment, word`` for each document and license found.

    ``notices`` holds pairs of a license and a text. ``containment`` is the largest share of a notice's
    ``words``-word shingles in one window, ``word`` the place of the first such window's first word.
    Notices of ``LONG`` shingles or more count from a share of ``least``. Shorter ones must be there
    in full, as a single word tells related licenses apart. Repeated rows count once. Null and empty texts have none.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(notices), "license string, text string")
    known = known.select("license", F.array_distinct(shingle_hashes(_normal(F.col("text")), words)).alias("notice")).distinct()
    flips = F.array(*(F.xxhash64(F.lit(b)) for b in range(BANDS)))
    known = known.select("*", F.size("notice").alias("size"), F.explode(flips).alias("flip")).withColumn("value", _min_hash(F.col("notice"), F.col("flip")))
    # A few rows for each notice.
    keys = known.withColumn("shingle", F.col("value").bitwiseXOR(F.col("flip"))).collect()
    first, longest = sorted({k["shingle"] for k in keys}), max(k["size"] for k in keys) * 5 // 4
    keys = spark.createDataFrame(keys, "license string, notice array<bigint>, size int, flip bigint, value bigint, shingle bigint")

    # A window agrees with a notice only if it holds the shingle with the notice's smallest hash, so only windows around such shingles are built.
    def met(shingles: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(shingles)), lambda i: F.get(shingles, i).isin(first))
        begin = lambda i: F.greatest(i - longest, F.lit(0))
        return F.transform(places, lambda i: F.struct(
            i.alias("at"), F.get(shingles, i).alias("shingle"), begin(i).alias("begin"), F.slice(shingles, begin(i) + 1, 2 * longest).alias("around")))

    shingles = F.array(shingle_hashes(_normal(F.col("text")), words))
    places = docs.select("doc_id", F.explode(F.transform(shingles, met)[0]).alias("met")).select("doc_id", "met.*").join(keys, "shingle")
    step = F.greatest(F.lit(1), F.floor(F.col("size") / 4).cast("int"))
    length = F.col("size") + step - 1
    earliest = F.greatest(F.ceil((F.col("at") - length + 1) / step).cast("int") * step, F.lit(0))
    windows = places.select("*", F.explode(F.sequence(earliest, F.col("at") - F.col("at") % step, step)).alias("word"))
    windows = windows.withColumn("window", F.slice("around", F.col("word") - F.col("begin") + 1, length))
    share = F.size(F.array_intersect("notice", "window")) / F.col("size")
    found = windows.filter(_min_hash(F.col("window"), F.col("flip")) == F.col("value")).select("doc_id", "license", "size", share.alias("containment"), "word")
    found = found.filter(F.col("containment") >= F.when(F.col("size") >= LONG, least).otherwise(1.0))
    best = found.groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("word")).alias("word"))).alias("best"))
    return best.select("doc_id", "license", "best.containment", (-F.col("best.word")).cast("long").alias("word"))
