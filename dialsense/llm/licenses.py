"""Find the licence of every file of a tree by its text and its folder.

Notices are cut out of each file around words that licences use, both within
their line and on to the version or the end of the usual wording. A licence file
(LICENSE, COPYING and the like) and the comment that opens a file are also
compared as a whole, with full licence texts among the templates. Notices and
templates become sparse TF-IDF vectors, with word frequencies counted over all
notices found, and a notice takes the template with the highest cosine, if that
reaches the threshold. A file without a notice of its own inherits from the
licence file in the nearest folder above it.

Null and empty texts have no notice but still inherit. A null path has no
folder. Of several licences in one file, and of several licence files in one
folder, the best match decides, ties to the first name. Repeated rows are
judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.functions.storage import new_work_dir

_FREE = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
         "as published by the Free Software Foundation; either version {} of the License")
#: Public licences with the notices that usually name them, and their full texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", _FREE.format("General Public License", 2)),
    ("GPL-3.0", _FREE.format("General Public License", 3)),
    ("LGPL-3.0", _FREE.format("Lesser General Public License", 3)),
    *((p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
)
#: Matches begin at a word and never give back part of one, so a very long word costs no more than as many short ones.
CUE = r"\b(?:licen[cs]ed?|public domain|permission is hereby granted|redistribution and use)\b"
_BEFORE = r"(?i)(?<!\S)(?:\S++[^\S\n]++){0,4}?\S*?"
#: A notice: such a word with a few words of its line on each side.
NOTICE = _BEFORE + CUE + r"\S*+(?:[^\S\n]++\S++){0,9}"
#: A notice that runs on over punctuation and line ends, to the version or through the usual wording.
LONG_NOTICE = (_BEFORE + r"(?:\b(?:licen[cs]ed?|free software)\b\S*+(?:\s++\S++){0,30}?"
               r"\s++\(?v(?:ersion\s+|\.?\s*)\d+(?:\.\d+)*"
               r"|\b(?:permission is hereby granted|redistribution and use)\b\S*+(?:\s++\S++){0,20})")
#: A comment in marks that opens a file, and the start of the first line that is no comment of its own.
BLOCK_COMMENT = r"\A\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->)"
NO_COMMENT = r"(?md)^(?![^\S\n]*+(?:#|//|--|;|%))"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.\w+)?$"
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def header(text: Column) -> Column:
    """The comment that opens a file, however long; empty if there is none."""
    # A comment line in front makes the first part end before any other line.
    lines = F.split(F.concat(F.lit("#\n"), F.ltrim(text)), NO_COMMENT, 2)[0]
    return F.concat(F.regexp_extract(text, BLOCK_COMMENT, 0), F.substring(lines, 3, 2**31 - 1))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def match_notices(notices: DataFrame) -> DataFrame:
    """(notice, licence, cosine) of each distinct notice that a template resembles."""
    spark = notices.sparkSession
    templates = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(TEMPLATES)], "template int, licence string, text string")
    terms = notices.select("notice", F.explode(_terms(F.col("notice"))).alias("term")).groupBy(
        "notice", "term").agg(F.count("*").alias("tf"))
    frequency = terms.groupBy("term").agg(F.count("*").alias("df"))
    total = notices.agg(F.count("*").alias("total"))
    idf = frequency.crossJoin(F.broadcast(total)).select(
        "term", (F.log((1 + F.col("total")) / (1 + F.col("df"))) + 1).alias("idf"))
    weighed = terms.join(idf, "term").select("notice", "term", "tf", (F.col("tf") * F.col("idf")).alias("w"))
    patterns = (templates.select("template", "licence", F.explode(_terms(F.col("text"))).alias("term"))
                .groupBy("template", "licence", "term").agg(F.count("*").alias("tf"))
                .join(idf, "term", "left")
                .select("template", "licence", "term", "tf",
                        (F.col("tf") * F.coalesce("idf", F.lit(1.0))).alias("v")))
    lengths = patterns.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"),
                                                F.sum("tf").alias("template_terms"))
    patterns = patterns.drop("tf").join(lengths, "template")
    own = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"), F.sum("tf").alias("terms"))
    scored = (weighed.join(F.broadcast(patterns), "term").groupBy(
                  "notice", "template", "licence", "length", "template_terms")
              .agg(F.sum(F.col("w") * F.col("v")).alias("dot")).join(own, "notice")
              # A few common words resemble any long text.
              .where(F.col("terms") * 4 >= F.col("template_terms"))
              .select("notice", "licence", (F.col("dot") / F.col("length") / F.col("norm")).alias("cosine")))
    best = F.min(F.struct((-F.col("cosine")).alias("distance"), "licence")).alias("best")
    return (scored.where(F.col("cosine") >= LEAST_COSINE).groupBy("notice").agg(best)
            .select("notice", "best.licence", (-F.col("best.distance")).alias("cosine")))


def _ancestors(path: Column) -> Column:
    """The folders above a path, each with its depth, the tree's root included."""
    parts = F.slice(F.split(path, "/"), F.lit(1), F.size(F.split(path, "/")) - 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("folder")))


def find_licences(files: DataFrame) -> DataFrame:
    """The columns of `files` but the text, with licence, cosine and licensed_by.

    `files` has path and text. licensed_by is the path of the file that states
    the licence: the file itself or the licence file it inherits from. Input columns
    of these three names are replaced.
    """
    others = [F.col(f"`{c}`") for c in files.columns if c not in ("text", "licence", "cosine", "licensed_by")]
    is_licence = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    noticed = F.when(F.col("text").rlike("(?i)" + CUE), F.array_distinct(F.concat(
        F.regexp_extract_all("text", F.lit(NOTICE), F.lit(0)),
        F.regexp_extract_all("text", F.lit(LONG_NOTICE), F.lit(0)),
        F.when(F.coalesce(is_licence, F.lit(False)), F.array("text")).otherwise(F.array(header(F.col("text")))))))
    keyed = files.select(F.struct(*others).alias("file"), F.col("path"),
                         F.xxhash64("path", "text").alias("key"), noticed.alias("notices"))
    # The search is the costly part: what it finds is written once and read by all steps below.
    path = new_work_dir(files.sparkSession, "licence-notices")
    keyed.write.parquet(path)
    keyed = files.sparkSession.read.parquet(path)
    held = keyed.where("notices IS NOT NULL").select("key", "path", F.explode("notices").alias("notice"))
    matched = match_notices(held.select("notice").distinct())
    best = F.min(F.struct((-F.col("cosine")).alias("distance"), "licence")).alias("best")
    own = (held.join(matched, "notice").groupBy("key", "path").agg(best)
           .select("key", "path", "best.licence", (-F.col("best.distance")).alias("cosine")))
    of_folder = (own.where(is_licence)
                 .groupBy(_folder(F.col("path")).alias("folder"))
                 .agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "licence", "path")).alias("best")))
    stated = own.select(F.col("key").alias("own_key"), F.struct(
        "licence", "cosine", F.col("path").alias("licensed_by")).alias("own"))
    known = keyed.drop("notices").join(stated, F.col("key") == F.col("own_key"), "left").drop("own_key")
    above = (known.where("own IS NULL AND path IS NOT NULL").select("key", "path").distinct()
             .select("key", F.explode(_ancestors(F.col("path"))).alias("above"))
             .select("key", "above.depth", "above.folder").join(of_folder, "folder")
             .groupBy("key").agg(F.max_by("best", "depth").alias("inherited"))
             .select(F.col("key").alias("heir"), F.struct(
                 "inherited.licence", (-F.col("inherited.distance")).alias("cosine"),
                 F.col("inherited.path").alias("licensed_by")).alias("inherited")))
    found = F.coalesce("own", "inherited")
    return (known.join(above, F.col("key") == F.col("heir"), "left")
            .select("file.*", found["licence"].alias("licence"), found["cosine"].alias("cosine"),
                    found["licensed_by"].alias("licensed_by")))
