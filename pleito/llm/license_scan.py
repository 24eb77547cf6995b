"""Find the licence of every file: its own notice, else that of the nearest licence file above it.

Notices are compared with known wordings by the cosine of their TF-IDF vectors:
licence files as a whole, other files by each sentence.  Equal notices are
compared once, however many files carry them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pleito.llm.shared import save

#: (licence, wording); a licence may have several.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the Software), to deal in the Software without restriction. The above "
            "copyright notice and this permission notice shall be included in all copies. The software is provided as "
            "is, without warranty of any kind."),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0. Software distributed under the License is distributed "
                   "on an as is basis, without warranties or conditions of any kind. See the License for permissions "
                   "and limitations under the License."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or any later version, without any warranty."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "BSD 3-Clause License. Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the copyright notice is retained. Neither the name of "
                     "the copyright holder nor the names of its contributors may be used to endorse products."),
    ("BSD-2-Clause", "BSD 2-Clause License. Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the copyright notice is retained."),
    ("ISC", "ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the copyright notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under Creative Commons Attribution NonCommercial 4.0."),
    ("CC0-1.0", "Released under CC0 1.0, dedicated to the public domain."),
    ("Unlicense", "This is free and unencumbered software released into the public domain under the Unlicense."),
    *((file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licenses").glob("*.txt"))),
]

#: Lines and sentences with one of these words are notices.
NOTICE_WORDS = r"(?i)licen[cs]e|copyright|permission|permitted|redistribut|warrant|public domain|spdx"

#: Names, without an ending, of files that license their folder and all below it.
LICENCE_FILES = ["license", "licence", "copying", "unlicense"]


def _terms(text: Column) -> Column:
    """Words and numbers of ``text`` in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|[0-9]+)"), 1)


def _template_terms(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                     for k, (name, text) in enumerate(templates)])
    return spark.range(1).select(F.inline(rows)).select(
        "template", "license", F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "template", "license", "term").agg(F.count("*").alias("n"))


def _best_templates(notices: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """The most similar licence of each distinct notice (notice_id, notice, files), if similar enough.

    Words that no template has are ignored; the others' weights follow from
    how many files have them.
    """
    wording = _template_terms(notices.sparkSession, templates)
    known = wording.select("term").distinct()
    terms = notices.select("notice_id", "files", F.explode(_terms(F.col("notice"))).alias("term")).join(
        known, "term").groupBy("notice_id", "term").agg(F.count("*").alias("n"), F.first("files").alias("files"))
    terms = save(terms, "notice-terms")
    every = notices.agg(F.sum("files")).first()[0] or 0
    weights = known.join(terms.groupBy("term").agg(F.sum("files").alias("files")), "term", "left").select(
        "term", (F.log((1 + F.lit(every)) / (1 + F.coalesce("files", F.lit(0)))) + 1).alias("idf"))
    weights = save(weights.coalesce(1), "term-weights")
    wording = wording.join(weights, "term").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = wording.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    wording = save(wording.join(lengths, "template").select(
        "template", "license", "term", (F.col("weight") / F.col("length") * F.col("idf")).alias("weight")).coalesce(1), "templates")
    own = terms.join(weights, "term").groupBy("notice_id").agg(
        F.sqrt(F.sum((F.col("n") * F.col("idf")) ** 2)).alias("length"))
    scores = terms.join(wording, "term").groupBy("notice_id", "template", "license").agg(
        F.sum(F.col("n") * F.col("weight")).alias("score"))
    best = scores.groupBy("notice_id").agg(
        F.max(F.struct("score", -F.col("template"), "license")).alias("best"))
    return best.join(own, "notice_id").select(
        "notice_id", F.col("best.license").alias("own_license"),
        F.least(F.col("best.score") / F.col("length"), F.lit(1.0)).alias("own_score")).where(F.col("own_score") >= least)


def _inherited(scanned: DataFrame) -> DataFrame:
    """Licence of each folder that holds files without their own, from the nearest licence file at or above it."""
    granted = scanned.where("is_licence and own_license is not null and folder is not null").groupBy("folder").agg(
        F.min(F.struct("path", "own_license", "own_score")).alias("by"))
    folders = scanned.where("own_license is null and folder is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("up")).select("folder", "up.*")
    return above.join(granted.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(
        F.max_by("by", "depth").alias("by"))


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """Licence of every row of ``files`` (doc_id, path, text).

    Returns doc_id, path, license, score (cosine, 0 to 1), origin (``notice``
    or ``inherited``) and licensed_by, the path whose notice counts.  A file
    takes the licence of the nearest licence file in its folder or above only
    if it has no notice like a template.  All four are null where nothing is
    found.  A null text has no notice, a null path no folder; repeated rows
    keep a result row each.
    """
    name = F.lower(F.regexp_extract("path", r"([^/]*)$", 1))
    is_licence = F.coalesce(F.regexp_replace(name, r"\..*$", "").isin(LICENCE_FILES), F.lit(False))
    lines = F.filter(F.split("text", r"[\r\n]+"), lambda line: line.rlike(NOTICE_WORDS))
    sentences = F.filter(F.split("text", r"(?<=[.!?;])\s+|\r?\n\s*\n"), lambda part: part.rlike(NOTICE_WORDS))
    notices = F.array_distinct(F.concat(F.array(F.when(is_licence, F.col("text")).otherwise(F.array_join(lines, "\n"))), sentences))
    found = files.select(
        "doc_id", "path",
        F.when(F.col("path").isNotNull(), F.regexp_replace("path", r"/?[^/]*$", "")).alias("folder"),
        is_licence.alias("is_licence"), F.when(F.col("text").rlike(NOTICE_WORDS), notices).alias("notices"))
    found = save(found.withColumn("notices_id", F.when(F.col("notices").isNotNull(), F.xxhash64("is_licence", "notices"))), "notices")
    parts = found.where("notices is not null").groupBy("notices_id").agg(
        F.first("notices").alias("notices"), F.first("is_licence").alias("is_licence"), F.count("*").alias("files")).select(
        "notices_id", "is_licence", "files", F.posexplode("notices").alias("place", "notice")).withColumn("notice_id", F.xxhash64("notice"))
    parts = save(parts, "notice-parts")
    distinct = save(parts.groupBy("notice_id").agg(F.first("notice").alias("notice"), F.sum("files").alias("files")), "distinct-notices")
    # A licence's text may name other licences, so its sentences count only if the whole is like none.
    best = parts.join(_best_templates(distinct, templates, least), "notice_id").groupBy("notices_id").agg(F.max(F.struct(
        (F.col("is_licence") & (F.col("place") == 0)).alias("whole"), "own_score", "own_license")).alias("best")).select(
        "notices_id", "best.own_license", "best.own_score")
    # Files without a notice stay out of the join, where they would all meet in one task.
    judged = found.where("notices_id is not null").join(best, "notices_id", "left")
    scanned = save(judged.unionByName(found.where("notices_id is null"), allowMissingColumns=True).drop("notices"), "own-licenses")
    own = F.col("own_license").isNotNull()
    return scanned.join(_inherited(scanned), "folder", "left").select(
        "doc_id", "path", F.coalesce("own_license", "by.own_license").alias("license"),
        F.coalesce("own_score", "by.own_score").alias("score"),
        F.when(own, "notice").when(F.col("by").isNotNull(), "inherited").alias("origin"),
        F.when(own, F.col("path")).otherwise(F.col("by.path")).alias("licensed_by"))
