"""Licences of files: from their notices, or from the nearest directory that has one.

Notices in files and whole licence files are compared with licence templates by the cosine
of their TF-IDF vectors, which are kept sparse: one row per word. So are the words around
each mention of rights, since a notice may stand inside a longer line. SPDX identifiers are
taken as declared. A file without a notice of
its own takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored

LEAST_SIMILARITY = 0.5
#: For words cut out of a longer line, which are as many as a template has: "released under the licence" alone names none.
LEAST_PART_SIMILARITY = 0.85

#: What "All rights reserved" means by itself. Open licences often begin with the same words, so any other match comes first.
RESERVED = "proprietary"

# Short notices by SPDX identifier, as authors write them in headers and licence files.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    (RESERVED, "All rights reserved."),
    # Titles of whole licence texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]

_CUE = r"(?i)licen[sc]e|copyright|all rights reserved|public domain|permission|redistribut|free software"
_CUE_WORD = r"(?i)licen[sc]e|copyright|reserved|domain|permission|redistribut|software"
_SPDX_NAME = r"\(*[A-Za-z\d](?:[\w.+:-]*[\w+])?\)*"
_SPDX = rf"(?i:SPDX-License-Identifier):\s*({_SPDX_NAME}(?:\s+(?:AND|OR|WITH)\s+{_SPDX_NAME})*)"
#: Words at the start of a licence file that hold its title.
TITLE_WORDS = 9
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([-._][^/]*)?$"


def notice_templates(spark: SparkSession) -> DataFrame:
    """(licence, text) rows of common short notices."""
    return spark.createDataFrame(NOTICES, "licence string, text string")


def _best() -> Column:
    """The licence of the most similar template in a group; ties go to the first name."""
    similarity = F.col("similarity")
    return F.min(F.struct((F.col("licence") == RESERVED).alias("reserved"), (-similarity).alias("order"), "licence", "similarity")).alias("best")


def _paragraphs(text: Column) -> Column:
    """Paragraphs of several lines, each joined to one, without the marks that start comment lines."""
    bare = F.regexp_replace(text, r"(?m)^[ \t*#/;%!<-]+|[ \t\r]+$", "")
    several = F.filter(F.split(bare, r"\n{2,}"), lambda part: F.btrim(part, F.lit("\n")).contains("\n"))
    return F.transform(several, lambda part: F.translate(part, "\n", " "))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")


def _frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.select(*keys, F.explode(_words(F.col("text"))).alias("word")).groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("tf"))


def match_notices(notices: DataFrame, templates: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """(notice, text) rows to (notice, licence, similarity) for those like a template.

    Inverse document frequencies come from the templates; a word that none of them has weighs
    most. Ties go to the licence that comes first by name, and "all rights reserved" counts last.
    """
    templates = templates.select("licence", "text").distinct().withColumn("template", F.xxhash64("licence", "text"))
    total = templates.count()
    terms = _frequencies(templates, "template", "licence")
    idf = terms.groupBy("word").agg((F.log((F.lit(total) + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    known = stored(terms.join(idf, "word").withColumn("weight", F.col("tf") * F.col("idf")))
    norms = known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"))
    unseen = F.log(F.lit(total + 1.0)) + 1
    words = stored(_frequencies(notices, "notice").join(idf, "word", "left").withColumn(
        "weight", F.col("tf") * F.coalesce("idf", unseen)))
    own = words.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = words.alias("w").join(known.alias("k"), "word").groupBy("notice", "template", "licence").agg(
        F.sum(F.col("w.weight") * F.col("k.weight")).alias("dot"))
    cosine = F.round(F.col("dot") / (F.col("norm") * F.col("template_norm")), 6)
    return dots.join(own, "notice").join(norms, "template").select("notice", "licence", cosine.alias("similarity")).filter(
        F.col("similarity") >= least_similarity).groupBy("notice").agg(_best()).select(
        "notice", "best.licence", "best.similarity")


def _spans(templates: DataFrame) -> list[tuple[int, int]]:
    """How many words stand before and after each mention of rights in the templates."""
    words = F.split("text", r"\s+")
    cues = templates.select(F.size(words).alias("size"), F.posexplode(words).alias("at", "word")).filter(F.col("word").rlike(_CUE_WORD))
    return sorted((r["at"], r["size"] - r["at"] - 1) for r in cues.select("at", "size").distinct().collect())


def _parts(lines: DataFrame, spans: list[tuple[int, int]]) -> DataFrame:
    """(doc_id, path, text) lines to rows of the words around each mention of rights."""
    words = lines.select("doc_id", "path", F.split("text", r"\s+").alias("words"))
    cues = words.withColumn("cues", F.filter(
        F.transform("words", lambda word, at: F.when(word.rlike(_CUE_WORD), at + 1)), lambda at: at.isNotNull()))

    def around(at: Column) -> Column:
        cuts = []
        for before, after in spans:
            start = F.greatest(at - before, F.lit(1))
            cuts.append(F.array_join(F.slice("words", start, at + after - start + 1), " "))
        return F.array(*cuts)

    return cues.select("doc_id", "path", F.explode(F.array_distinct(F.flatten(F.transform("cues", around)))).alias("text"))


def scan_licences(files: DataFrame, templates: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """(doc_id, path, text) files to (doc_id, path, licence, similarity, licensed_by), a row for each input row.

    A file's licence is that of its SPDX identifier or of its notice most like a template: any line
    or paragraph that speaks of rights or a part of it, wherever it stands and however it is wrapped,
    or the text or title of a licence file. ``licensed_by`` is the file's own
    path or the directory whose licence file it inherits from; directories are searched upwards,
    and a directory with several licence files takes the best match. Files without any licence
    have NULLs. NULL texts have no notice, and files with a NULL path inherit nothing. Repeated
    rows stay. Other columns are ignored.
    """
    files = files.select("doc_id", "path", F.col("text").cast("string").alias("text"))
    is_licence = F.col("path").rlike(_LICENCE_FILE)
    cued = F.filter(F.concat(F.split("text", "\n"), _paragraphs(F.col("text"))), lambda line: line.rlike(_CUE))
    title = F.array_join(F.slice(F.split(F.btrim("text", F.lit(" \t\r\n")), r"\s+"), 1, TITLE_WORDS), " ")
    lines = stored(files.select("doc_id", "path", F.explode(cued).alias("text")))
    whole = lines.unionByName(files.filter(is_licence).select("doc_id", "path", F.explode(F.array("text", title)).alias("text")))
    found = stored(whole.withColumn("least", F.lit(least_similarity)).unionByName(_parts(lines, _spans(templates)).withColumn(
        "least", F.lit(max(least_similarity, LEAST_PART_SIMILARITY)))).withColumn("notice", F.xxhash64("text")))
    # The same notice stands in many files: each is compared once.
    matched = match_notices(found.select("notice", "text").dropDuplicates(["notice"]), templates, least_similarity)
    declared = lines.select("doc_id", "path", F.regexp_extract("text", _SPDX, 1).alias("licence"), F.lit(1.0).alias("similarity")).filter(
        "licence != ''")
    own = stored(found.join(stored(matched), "notice").filter("similarity >= least").select(
        "doc_id", "path", "licence", "similarity").unionByName(declared).groupBy("doc_id", "path").agg(_best()).select(
        "doc_id", "path", "best.licence", "best.similarity"))

    parent = F.regexp_replace("path", r"/?[^/]*$", "")
    directories = own.filter(is_licence).groupBy(parent.alias("directory")).agg(_best()).select(
        "directory", "best.licence", "best.similarity")
    same_file = F.col("f.doc_id").eqNullSafe(F.col("o.doc_id")) & F.col("f.path").eqNullSafe(F.col("o.path"))
    listed = stored(files.select("doc_id", "path").alias("f").join(own.alias("o"), same_file, "left").select(
        "f.doc_id", "f.path", "o.licence", "o.similarity"))
    # Paths meet the directories above them: every path without a licence once per level.
    parts = F.split(parent, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("directory")))
    nearest = listed.filter("licence IS NULL AND path IS NOT NULL").select("path").distinct().select(
        "path", F.inline(above)).join(stored(directories), "directory").groupBy("path").agg(
        F.max(F.struct("depth", "directory", "licence", "similarity")).alias("near"))
    return listed.alias("l").join(nearest.alias("n"), "path", "left").select(
        "l.doc_id", "path", F.coalesce("l.licence", "n.near.licence").alias("licence"),
        F.coalesce("l.similarity", "n.near.similarity").alias("similarity"),
        F.when(F.col("l.licence").isNotNull(), F.col("path")).otherwise(F.col("n.near.directory")).alias("licensed_by"))
