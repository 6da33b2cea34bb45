"""Licence notices in documents, found by comparing passages with known notices.

Passages and notices are compared as sets of word pairs by their Dice
coefficient. A coefficient of at least ``t`` bounds how far the two sets can
differ in size and how many pairs of the notice may be missing, so most texts
and notices need no comparison. All of it is column expressions inside one scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.textio import read_table

#: Common licence notices, and paragraphs that single licences are known by, with SPDX identifiers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright to the public domain."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]


def normal_text(text: Column) -> Column:
    """Lower case; everything but letters, digits and line ends becomes a space."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def word_pairs(normal: Column) -> Column:
    """The pairs of neighbouring words of one passage of normal text, in order."""
    words = F.split(F.trim(F.regexp_replace(normal, r"\s+", " ")), " ")
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def telling_pairs(pairs: list[str], least: float) -> list[str]:
    """So many distinct pairs of a notice, the longest ones, that whatever reaches ``least`` has one of them."""
    distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
    return distinct[:len(distinct) - math.ceil(len(distinct) * least / (2 - least) - 1e-9) + 1]


def _computed_once(value: Column) -> Column:
    """Filters on a plain column are merged into its expression and repeat the work; a generated column stays."""
    return F.explode_outer(F.array(value))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id, passage_no, license, dice, passage``: each passage that matches a notice, with the best match.

    Passages are the lines of a text and, where blank lines part it, its paragraphs; ``passage`` is in normal
    form. A passage counts as a whole, and so does each stretch of it that begins with a pair of the notice and is as
    long, so notices inside sentences are found. ``notices`` holds (name, text) and is a short list that travels
    with the plan. Equal coefficients take the last name in order. Null or empty text and text without words match
    nothing, nor do notices of a single word.
    """
    known = docs.sparkSession.createDataFrame(notices or NOTICES, "license string, text string").select(
        "license", word_pairs(normal_text(F.col("text"))).alias("pairs")).where(F.size("pairs") > 0).collect()
    telling = [telling_pairs(pairs, least) for _, pairs in known]
    wanted = F.array(*[
        F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, dict.fromkeys(pairs))).alias("pairs"),
                 F.lit(len(pairs)).alias("length"), F.array(*map(F.lit, own)).alias("telling"))
        for (name, pairs), own in zip(known, telling)])
    # Normal text holds no signs that a pattern could take for its own.
    any_telling = r"(?<![^\s])(?:" + "|".join(sorted({pair.replace(" ", r"\s+") for own in telling for pair in own})) + r")(?!\S)"
    lines = F.split("normal", "\n")
    passages = F.when(F.col("normal").rlike(r"\n *\n"), F.concat(lines, F.split("normal", r"\n *\n"))).otherwise(lines)
    rows = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _computed_once(normal_text(F.col("text"))).alias("normal"))
            .where(F.col("normal").rlike(any_telling))
            .select("doc_id", F.posexplode(passages).alias("passage_no", "passage"))
            .where(F.col("passage").rlike(any_telling))
            .select("doc_id", "passage_no", "passage", _computed_once(word_pairs(F.col("passage"))).alias("pairs"))
            .select("*", _computed_once(F.array_distinct("pairs")).alias("distinct")))

    def dice(own: Column, notice: Column) -> Column:
        return 2 * F.size(F.array_intersect(own, notice["pairs"])) / (F.size(own) + F.size(notice["pairs"]))

    def best_part(notice: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size("pairs")),
                          lambda at: F.array_contains(notice["pairs"], F.element_at("pairs", at)))
        parts = F.transform(starts, lambda at: dice(F.array_distinct(F.slice("pairs", at, notice["length"])), notice))
        spread = (2 - least) / least
        alike = F.size("distinct").between(F.size(notice["pairs"]) / spread, F.size(notice["pairs"]) * spread)
        return F.greatest(F.array_max(parts), F.when(alike, dice(F.col("distinct"), notice)))

    close = F.filter(wanted, lambda notice: F.arrays_overlap("distinct", notice["telling"]))
    scored = F.transform(close, lambda notice: F.struct(best_part(notice).alias("dice"), notice["license"].alias("license")))
    return (rows.select("doc_id", "passage_no", "passage", _computed_once(F.array_max(scored)).alias("best"))
            .where(F.col("best.dice") >= least)
            .select("doc_id", "passage_no", "best.license", "best.dice", F.trim("passage").alias("passage")))


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
