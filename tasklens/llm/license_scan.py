"""Find licence notices in documents by MinHash retrieval and exact containment.

Texts are cut into overlapping windows, long enough for any notice of a length
class to lie whole in one of them.  A window and a notice meet when one of
their MinHash values agrees.  A notice fills two fifths of its window at
least, so with 16 values it is missed with a probability of 0.6**16 = 0.0003 in
one window, and less as neighbouring windows overlap.  The share of the
notice's three-word shingles that the window really has then decides.  Notices
of related licences differ in a few words only, so the window must also have
all shingles of the name and version.

Most texts and windows hold no notice at all.  They are set aside by anchor
words: a few words of each notice, chosen so that the shingles without any of
them are too few to reach the required share.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.llm.expressions import let, words_of
from tasklens.sources.tables import read_table

WIDTH = 3
N_HASHES = 16
MIN_CONTAINMENT = 0.8

#: GNU licences: short name, full name, versions.
GNU = [("GPL", "GNU General Public License", ("1", "2", "3")), ("LGPL", "GNU Library General Public License", ("2",)),
       ("LGPL", "GNU Lesser General Public License", ("2.1", "3")), ("AGPL", "GNU Affero General Public License", ("3",))]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_notices() -> list[tuple[str, str]]:
    found = []
    for short, name, versions in GNU:
        for version in versions:
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            found += [(license, notice) for notice in (
                f"This work is licensed under the [{name}, version {version}].",
                f"you can redistribute it and/or modify it under the terms of the [{name} as published] by the Free Software Foundation, either [version {version} of the License]",
                f"you can redistribute it and/or modify it under the terms of the [{name}, version {version}], as published by the Free Software Foundation")]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for short, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            found += [(f"CC-{short}-{version}", f"Licensed under [CC {short} {version}]."),
                      (f"CC-{short}-{version}", f"This work is licensed under a [Creative Commons {name} {version}] {kind} License.")]
    return found


def _short_notices() -> list[tuple[str, str]]:
    """Licences named in a few words, and their SPDX identifiers."""
    found = [(name, f"[{text}]") for name, text in (
        ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"))]
    identifiers = {i: i for i in ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0")}
    for short, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")):
        license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        found += [(license, f"[the GNU {short} v{version}]"), (license, f"[the GNU {short}v{version}]")]
        identifiers |= {license + end: license for end in ("", "-only", "-or-later")}
    return found + [(license, f"[SPDX-License-Identifier: {i}]") for i, license in identifiers.items()]


#: Licence names and wordings of their usual notices.  Words in brackets, three
#: or more, set a notice apart from those of other licences and versions.
NOTICES = [
    ("MIT", "Released under [the MIT License]."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-1.1", "Licensed under the [Apache License, Version 1.1]."),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]"),
    *_gnu_notices(),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "this list of conditions and the following disclaimer in the documentation and/or other materials provided [with the distribution. THIS SOFTWARE IS PROVIDED BY]"),
    ("BSD-3-Clause", "[Neither the name of] the copyright holder nor the names of its contributors may be used to [endorse or promote products] derived from this software without specific prior written permission"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    *_creative_commons_notices(),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee [is hereby granted, provided]"),
    *_short_notices(),
    ("All-rights-reserved", "[All rights reserved]."),
]


def _plain(text: Column) -> Column:
    """Lower case, with common punctuation as spaces, and the label of SPDX identifiers as three words."""
    for mark in '.,;:()[]"/':
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.replace(F.lower(text), F.lit("spdx-license-identifier"), F.lit("spdx license identifier"))


def _shingles(words: Column) -> Column:
    last = F.greatest(F.size(words) - (WIDTH - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, WIDTH)))


def _marks(notice: Column) -> Column:
    """Shingles of the bracketed words of ``notice``."""
    marked = F.regexp_extract_all(notice, F.lit(r"\[([^\]]+)\]"), F.lit(1))
    return F.flatten(F.transform(marked, lambda words: _shingles(words_of(_plain(words)))))


def _min_hashes(shingles: Column) -> Column:
    return F.array(*[
        F.struct(F.lit(k).alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(k)))).alias("low"))
        for k in range(N_HASHES)])


def anchor_words(notice: list[str], min_containment: float) -> set[str]:
    """Words of which at least one is in any text that holds ``min_containment`` of the notice's shingles."""
    left = [set(notice[i : i + WIDTH]) for i in range(max(1, len(notice) - WIDTH + 1))]
    allowed, chosen = min_containment * len(left), set()
    while len(left) >= allowed:
        counts = {w: (sum(w in s for s in left), len(w), w) for s in left for w in s}
        best = max(counts, key=lambda w: (len(w) > 6, *counts[w]))  # long words are rare
        chosen.add(best)
        left = [s for s in left if best not in s]
    return chosen


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and licence found in it.

    ``containment`` is the best share of a notice's shingles found together,
    ``first_word`` the word (from 0) at which the first such window starts.
    Case and punctuation are ignored.  The shared opening of the BSD licences is
    reported as ``BSD``, their variant where its own clause is there.  Null and empty texts have no licence.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "license string, notice string").select(
        "license", words_of(_plain(F.col("notice"))).alias("words"), _marks(F.col("notice")).alias("marks"))
    known = known.withColumn("shingles", F.array_distinct(_shingles(F.col("words"))))
    rows = known.collect()
    anchors = sorted(set().union(*[anchor_words(r["words"], min_containment) for r in rows]))
    #: length class: the power of two that a notice's shingles fit in
    classed = [(r["license"], 1 << (len(r["shingles"]) - 1).bit_length(), r["shingles"], r["marks"]) for r in rows]
    classes = sorted({c for _, c, *_ in classed})
    bands = spark.createDataFrame(classed, "license string, class int, notice array<long>, marks array<long>").select(
        "license", "class", "notice", "marks", F.inline(_min_hashes(F.col("notice"))))
    has_anchor = let(F.lower("text"), lambda low: reduce(or_, [F.contains(low, F.lit(a)) for a in anchors]))
    with_words = docs.filter(has_anchor).select(
        "doc_id", _text_windows(words_of(_plain(F.col("text"))), classes, anchors).alias("windows"))
    # The outer form keeps the optimizer from testing for empty arrays before it looks for anchors.
    windows = with_words.select("doc_id", F.inline_outer("windows"))
    hashed = windows.select("doc_id", "class", "first_word", "shingles", F.inline(_min_hashes(F.col("shingles"))))
    met = hashed.join(F.broadcast(bands), ["class", "band", "low"])  # a few values for each notice
    share = F.size(F.array_intersect("shingles", "notice")) / F.size("notice")
    set_apart = F.size(F.array_except("marks", "shingles")) == 0
    return met.filter(set_apart).withColumn("containment", share).filter(F.col("containment") >= min_containment).groupBy(
        "doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))


def _text_windows(words: Column, classes: list[int], anchors: list[str]) -> Column:
    """Windows of each class that have an anchor: 5/4 of its length, a new one after each quarter."""
    known = F.array(*[F.lit(a) for a in anchors])

    def cut(words: Column, shingles: Column) -> Column:
        found = []
        for size in classes:
            step = max(1, size // 4)
            starts = F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(step))
            near = F.filter(starts, lambda i: F.arrays_overlap(F.slice(words, i + 1, size + step + WIDTH - 1), known))
            found.append(F.transform(near, lambda i: F.struct(
                F.lit(size).alias("class"), i.alias("first_word"), F.slice(shingles, i + 1, size + step).alias("shingles"))))
        return F.concat(*found)

    return let(words, lambda w: let(_shingles(w), lambda shingles: cut(w, shingles)))


def found_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
