"""Licences of files, from their notices or from the nearest licence file above them.

A notice is a licence file's whole text, a whole comment that speaks of
licensing, or else a line that does. An SPDX tag in it names the licences.
Otherwise the notice is compared with full licence texts, standard headers and
common short forms as TF-IDF vectors: words that few of these use weigh more. A
licence counts only if the notice also has its marks, such as name and version,
so a licence without templates isn't taken for its nearest neighbour. A file
without a recognised notice has the licence of the nearest ancestor directory
that holds a licence file. Each distinct notice is compared once, however many
files carry it.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlens.session import materialize

_GPL_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
               "by the Free Software Foundation, either version {} of the License, or (at your option) any later version. This program "
               "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
               "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details.")
_GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")]
_CC = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
#: SPDX identifiers with the short notices and standard headers they are known by.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "License: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "License: Apache 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
                   "for the specific language governing permissions and limitations under the License."),
    *[(licence, f"This work is licensed under the GNU {name}, version {version}.") for licence, name, version in _GNU],
    *[(licence, f"License: {licence.split('-')[0]}v{version}") for licence, _, version in _GNU],
    *[(licence, _GPL_HEADER.format(name, version, name)) for licence, name, version in _GNU],
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Released under the ISC License."),
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in _CC],
    *[(f"CC-{short}-4.0", f"Licensed under the Creative Commons {name} 4.0 International License.") for short, name in _CC],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
_PLAIN_GPL = r"^(?=.*(?:(?<!lesser )(?<!library )(?<!affero )general public licen[cs]e|\bgpl))"
_BSD_TERMS = "redistribution and use in source and binary forms"
#: What a notice of each licence has, in lower-case words with single spaces between them.
MARKS = {
    "MIT": r"\bmit licen[cs]e\b|\blicen[cs]ed? (?:under )?(?:the )?mit\b|permission is hereby granted free of charge",
    "Apache-2.0": r"\bapache (?:software )?(?:licen[cs]e )?(?:version |v ?)?2\b",
    "GPL-2.0": _PLAIN_GPL + r"(?=.*(?:version |\bv ?|gpl ?v?)2\b(?! 1\b))",
    "GPL-3.0": _PLAIN_GPL + r"(?=.*(?:version |\bv ?|gpl ?v?)3\b)",
    "LGPL-2.1": r"^(?=.*(?:(?:lesser|library) general public licen[cs]e|\blgpl))(?=.*(?:version |\bv ?|gpl ?v?)2 1\b)",
    "LGPL-3.0": r"^(?=.*(?:lesser general public licen[cs]e|\blgpl))(?=.*(?:version |\bv ?|gpl ?v?)3\b)",
    "AGPL-3.0": r"^(?=.*(?:affero general public licen[cs]e|\bagpl))(?=.*(?:version |\bv ?|gpl ?v?)3\b)",
    "BSD-3-Clause": rf"\bbsd (?:style|3|licen[cs]e)\b|\b(?:3 clause|new|modified) bsd\b|^(?!.*all advertising materials).*{_BSD_TERMS}"
                    r"(?:.*endorse or promote|(?!.*redistributions in binary form))",
    "BSD-2-Clause": rf"\bbsd 2\b|\b(?:2 clause|simplified) bsd\b|{_BSD_TERMS}(?!.*(?:endorse or promote|all advertising materials))"
                    r".*redistributions in binary form",
    "ISC": r"\bisc\b|with or without fee is hereby granted provided that the above copyright notice",
    "MPL-2.0": r"\b(?:mozilla public licen[cs]e|mpl) (?:version |v ?)?2\b",
} | {f"CC-{short}-4.0": rf"\b(?:{short.lower().replace('-', ' ')}|{name.lower().replace('-', ' ')}) 4\b" for short, name in _CC}
COPYRIGHT = r"(?i)copyright[^\r\n.]*?\b\d{4}\b[^\r\n.]*"
NOTICE = r"(?i)licen[cs]e|copyright|spdx-|creative commons|permission is hereby|redistribution and use"
COMMENT = r'(?s:/\*.*?\*/|<!--.*?-->|""".*?""")|(?m:(?:^[ \t]*+(?:#|//|--|;|%)[^\r\n]*+(?:\r?\n|\z))++)'
_SPDX_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _directory(path: Column) -> Column:
    """The directory of ``path``; '' for a file at the top."""
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), "/$", "")


def _notices(text: Column, whole: Column) -> Column:
    """Structs of ``notice`` and ``rank``: 2 for a licence file's whole text, 1 for comments, 0 for lines."""
    ranked = lambda notices, rank: F.transform(notices, lambda n: F.struct(F.lit(rank).alias("rank"), n.alias("notice")))
    speaks = lambda part: part.rlike(NOTICE)
    comments = F.filter(F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)), speaks)
    lines = F.filter(F.split(text, r"\R"), speaks)
    none = F.array().cast("array<struct<rank:int,notice:string>>")
    return F.when(speaks(text), F.concat(
        F.when(whole, ranked(F.array(text), 2)).otherwise(none), ranked(F.array_distinct(comments), 1),
        ranked(F.array_distinct(lines), 0))).otherwise(none)


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with whole licence texts.

    AGPL-3.0 has the terms of GPL-3.0 but for one section, and the Creative
    Commons licences share most of theirs, so one text with the names changed
    stands for each of these.
    """
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    for short, name in _CC:
        texts.setdefault(f"CC-{short}-4.0", texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", name))
    return list(texts.items())


def _terms(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``term`` and the weight ``tf`` of how often the term stands in the text."""
    return rows.select(key, F.explode(F.split(F.trim(text), " ")).alias("term")).groupBy(key, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf"))


def _plain(text: Column) -> Column:
    """Lower-case words with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _tagged(notices: DataFrame) -> DataFrame:
    """``notice`` and ``licence`` of every identifier in SPDX tags; exceptions and 'or later' are left out."""
    names = F.flatten(F.transform(F.regexp_extract_all("notice", F.lit(SPDX_TAG), F.lit(1)), lambda tag: F.split(
        F.regexp_replace(F.regexp_replace(tag, r"\s+WITH\s+[^\s()]+", ""), r"[()]", ""), r"\s+(?:AND|OR)\s+")))
    return notices.select("notice", F.explode(F.array_distinct(names)).alias("licence")).select(
        "notice", F.regexp_replace("licence", r"(?:-only|-or-later|\+)$", "").alias("licence")).where(
        ~F.col("licence").isin("NONE", "NOASSERTION")).distinct()


def recognise(notices: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.6) -> DataFrame:
    """``notice``, ``licence`` and ``score`` of each distinct notice that is recognised.

    SPDX tags give all licences they name, with score 1. Other notices have the
    licence of their best template, if its cosine is ``least`` or more; ties go
    to the first by name. Copyright statements don't count, as they name people.
    """
    spark: SparkSession = notices.sparkSession
    templates = TEMPLATES + full_texts() if templates is None else templates
    distinct = materialize(notices.select("notice").distinct().withColumn("n", F.monotonically_increasing_id()))
    tag = F.col("notice").rlike(SPDX_TAG)
    plain = materialize(distinct.where(~tag).select("n", _plain(F.regexp_replace("notice", COPYRIGHT, "")).alias("plain")))
    known = materialize(spark.createDataFrame([(k, *t, MARKS.get(t[0], "")) for k, t in enumerate(templates)],
                                              "t int, licence string, words string, mark string").withColumn("words", _plain(F.col("words"))))
    pattern = _terms(known, "t", "words")
    weight = pattern.groupBy("term").agg((F.log((len(templates) + 1) / F.count("*"))).alias("idf"))
    pattern = materialize(pattern.join(weight, "term").select("t", "term", "idf", (F.col("tf") * F.col("idf")).alias("v")))
    lengths = pattern.groupBy("t").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("length"))
    weighed = materialize(_terms(plain, "n", "plain").join(F.broadcast(pattern.select("term", "idf").distinct()), "term", "left").select(
        "n", "term", (F.col("tf") * F.coalesce("idf", F.lit(math.log(len(templates) + 1)))).alias("w")))
    size = weighed.groupBy("n").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    cosine = weighed.join(F.broadcast(pattern.select("t", "term", "v")), "term").groupBy("n", "t").agg(
        F.sum(F.col("w") * F.col("v")).alias("dot")).join(size, "n").join(lengths, "t").select(
        "n", "t", (F.col("dot") / F.col("size") / F.col("length")).alias("score"))
    fits = cosine.where(F.col("score") >= least).join(known.drop("words"), "t").join(plain, "n").where(F.expr("plain rlike mark"))
    best = fits.groupBy("n").agg(F.min(F.struct(-F.round("score", 9), "licence")).alias("best"), F.max("score").alias("score"))
    return distinct.join(best, "n").select("notice", "best.licence", "score").unionByName(
        _tagged(distinct.where(tag)).withColumn("score", F.lit(1.0)))


def licences(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per path: ``licences`` (sorted SPDX identifiers), ``origin`` and ``inherited_from``.

    ``origin`` is 'own', 'inherited' or 'none'. Rows with equal paths are one
    file. A null text counts as empty; a file with a null path inherits nothing.
    Comments count only if a licence file's whole text isn't recognised, and
    lines only if no comment is either.
    """
    name = F.regexp_extract(path_col, r"[^/]*$", 0)
    rows = files.select(F.col(path_col).alias("path"), F.explode_outer(_notices(
        F.coalesce(F.col(text_col), F.lit("")), F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)))).alias("said")).select("path", "said.*")
    rows = materialize(rows.distinct())
    known = materialize(recognise(rows.where("notice is not null")))
    found = F.collect_set(F.when(F.col("licence").isNotNull(), F.struct("rank", "licence")))
    own = materialize(rows.join(known, "notice", "left").groupBy("path").agg(found.alias("found"))
                      .withColumn("top", F.array_max("found")["rank"])
                      .select("path", F.array_sort(F.array_distinct(F.transform(F.filter(
                          "found", lambda x: x["rank"] == F.col("top")), lambda x: x["licence"]))).alias("licences"))
                      .withColumn("directory", _directory(F.col("path"))))
    grants = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE) & (F.size("licences") > 0)).groupBy(
        F.col("directory").alias("ancestor")).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("licences")))).alias("granted"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    nearest = own.where("directory is not null").select("directory").distinct().select(
        "directory", F.explode(F.array_distinct(above)).alias("ancestor")).join(grants, "ancestor").groupBy("directory").agg(
        F.max_by(F.struct("ancestor", "granted"), F.length("ancestor")).alias("near"))
    none = F.size("licences") == 0
    return own.join(nearest, "directory", "left").select(
        F.col("path").alias(path_col), F.when(none, F.coalesce("near.granted", "licences")).otherwise(F.col("licences")).alias("licences"),
        F.when(~none, "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(none, F.col("near.ancestor")).alias("inherited_from"))
