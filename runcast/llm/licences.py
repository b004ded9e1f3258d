"""Licences of files, from their headers and from licence files above them.

Licence files and comment blocks are compared whole with the full texts of
licences, and what they say of a licence (blocks, lines and sentences) with known
notices, by the cosine of their TF-IDF vectors, kept sparse: one row for each
word. A file without a notice of its own has the licence of the nearest folder
above it that holds a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcast.session import cut_lineage

#: Full texts by SPDX identifier; what follows a ``_`` in a file's name tells variants apart.
TEXTS: dict[str, list[str]] = {}
for _file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")):
    TEXTS.setdefault(_file.stem.split("_")[0], []).append(_file.read_text("utf-8"))

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Notices by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "The MIT License (MIT)", "MIT License", TEXTS["MIT"][0].split("\n\n")[1]],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License.", "Apache License Version 2.0"],
    "BSD-2-Clause": ["Licensed under the 2-clause BSD License.", "BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the 3-clause BSD License.", "BSD 3-Clause License"],
    "MPL-1.1": ["This work is subject to the terms of the Mozilla Public License, version 1.1.", "Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "This work is subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
}
for _name, _kind, _versions in (("GPL", "", ("1", "2", "3")), ("LGPL", "Lesser ", ("2.1", "3"))):
    for _version in _versions:
        _id = f"{_name}-{_version if '.' in _version else _version + '.0'}"
        TEMPLATES[f"{_id}-only"] = [f"This work is licensed under the GNU {_kind}General Public License, version {_version}.", f"GNU {_kind}General Public License Version {_version}"]
        TEMPLATES[f"{_id}-or-later"] = [_GNU.format(_kind, _version)]
for _id, _notices in TEMPLATES.items():
    _notices.append(f"SPDX-License-Identifier: {_id}")

#: The least cosine of a match with a notice, and with a full text: any two
#: legal texts share many words. Then the names of licence files.
MIN_COSINE, MIN_TEXT_COSINE = 0.7, 0.92
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
NOTICE = r"(?i)licen[sc]e|copyright|spdx|(terms of)"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+([.-][a-z0-9]+)*"), F.lit(0))


def match_notices(lines: DataFrame, templates: dict[str, list[str]], least: float = MIN_COSINE) -> DataFrame:
    """``lines`` has texts ``line`` with distinct ``key``. Returns the ``key``
    of those close enough to a template, with its name as ``licence`` and the
    ``cosine``; of equally close templates, the first by name. A short template
    that names a version fits only what names it too."""
    spark = lines.sparkSession
    rows = [(i, *x) for i, x in enumerate((k, t) for k, texts in templates.items() for t in texts)]
    known = spark.createDataFrame(rows, "template int, licence string, notice string")
    known = known.select("template", "licence", F.length("notice").alias("size"), F.explode(_terms(F.col("notice"))).alias("term")).groupBy("template", "licence", "size", "term").agg(F.count("*").alias("tf"))
    rare = F.log(F.lit(1 + len(rows)) / (1 + F.coalesce("df", F.lit(0)))) + 1
    frequency = known.groupBy("term").agg(F.count("*").alias("df"))
    known = known.join(frequency, "term").withColumn("x", F.col("tf") * rare).withColumn("version", ((F.col("size") < 300) & F.col("term").rlike("[0-9]")).cast("int"))
    length = known.groupBy("template").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"), F.sum("version").alias("versions"))
    known = cut_lineage(known.join(length, "template").select("template", "licence", "term", "version", "versions", (F.col("x") / F.col("norm")).alias("y")))
    terms = lines.select("key", F.explode(_terms(F.col("line"))).alias("term")).groupBy("key", "term").agg(F.count("*").alias("tf"))
    terms = cut_lineage(terms.join(F.broadcast(frequency), "term", "left").select("key", "term", (F.col("tf") * rare).alias("x")))
    norms = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"))
    cosine = terms.join(F.broadcast(known), "term").groupBy("key", "template", "licence", "versions").agg(F.sum(F.col("x") * F.col("y")).alias("dot"), F.sum("version").alias("named"))
    cosine = cosine.where("named = versions").join(norms, "key").select("key", "licence", F.round(F.col("dot") / F.col("norm"), 6).alias("cosine"))
    best = cosine.where(F.col("cosine") >= least).groupBy("key").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("best"))
    return best.select("key", "best.licence", (-F.col("best.c")).alias("cosine"))


def _passages(path: Column, text: Column) -> Column:
    """What to compare in a file: structs of ``line`` and ``whole``, which
    holds for what may be a full text. Blocks end at blank lines; marks of
    comments at the starts of their lines count as blanks."""
    blocks = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda b: b.rlike(NOTICE))
    joined = F.transform(blocks, lambda b: F.regexp_replace(b, r"\n[^\p{L}\p{N}\n]*", " "))
    lines = F.flatten(F.transform(blocks, lambda b: F.split(b, "\n")))
    sentences = F.flatten(F.transform(joined, lambda b: F.split(b, r"(?<=[.;!?])\s+")))
    notices = F.array_distinct(F.filter(F.transform(F.concat(joined, lines, sentences), F.trim), lambda x: x.rlike(NOTICE)))
    full = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(joined)
    marked = lambda texts, whole: F.transform(texts, lambda x: F.struct(F.lit(whole).alias("whole"), x.alias("line")))
    return F.concat(marked(full, True), marked(notices, False))


def _folder(path: Column) -> Column:
    """The folder of a path; '' for what lies in none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, texts: dict[str, list[str]] = TEXTS) -> DataFrame:
    """``files`` has ``path`` (parts separated by ``/``) and ``text``; other
    columns are ignored. Returns one row for each distinct path: ``licence``,
    ``cosine`` (of the file's own notice) and ``origin``: ``header`` for an own
    notice, else the licence folder it is inherited from. All three are null
    without a licence. Null paths are left out; null texts have no notice. A full
    text counts before a notice; of several, also in rows that repeat a path,
    the closest counts."""
    files = files.where("path is not null").select("path", "text")
    passages = files.select("path", F.explode_outer(_passages(F.col("path"), F.coalesce("text", F.lit("")))).alias("p"))
    lines = cut_lineage(passages.select("path", "p.whole", "p.line", F.sha2(F.col("p.line").cast("binary"), 256).alias("key")))
    distinct = lambda whole: lines.where(F.col("whole") == whole).select("key", "line").dropDuplicates(["key"])
    matched = match_notices(distinct(True), texts, MIN_TEXT_COSINE).withColumn("whole", F.lit(True))
    matched = cut_lineage(matched.unionByName(match_notices(distinct(False), templates).withColumn("whole", F.lit(False))))
    closest = F.min(F.struct(F.coalesce(~F.col("whole") | F.col("licence").isNull(), F.lit(True)).alias("notice"), F.coalesce(-F.col("cosine"), F.lit(9.0)).alias("c"), "licence"))
    own = lines.select("path", "whole", "key").join(matched, ["key", "whole"], "left").groupBy("path").agg(closest.alias("own"))
    own = cut_lineage(own.select("path", _folder(F.col("path")).alias("folder"), "own.licence", F.when(F.col("own.c") <= 0, -F.col("own.c")).alias("cosine")))

    given = own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("folder").agg(F.min("licence").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(given.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("near"))
    header = F.col("licence").isNotNull()
    return own.join(cut_lineage(nearest), "folder", "left").select(
        "path", F.coalesce("licence", "near.given").alias("licence"), "cosine", F.when(header, "header").otherwise(F.col("near.above")).alias("origin")
    )
