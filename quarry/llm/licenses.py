"""Licences of files: notices in the files themselves, and licence files inherited down the folder tree.

Notices are compared with licence templates by the cosine of sparse TF-IDF vectors.  A file without
a notice of its own takes the licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

# Sentences by which public licences are usually named in files or begin, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License."],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain."],
}
NOTICE = r"(?i)licen[cs]e|copyright|spdx|redistribution|permission is hereby|public domain"
# A line break within a sentence, with the comment marks of the next line.
WRAPPED = r"(?<=[\p{L}\d,;])[ \t]*\r?\n[ \t#*/;]*(?=[\p{Ll}(])"
SENTENCE_END = r"[\r\n]+|(?<=[.!?])\s+(?=\p{Lu})"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
MIN_COSINE = 0.35


def template_sentences(spark: SparkSession) -> DataFrame:
    """The built-in templates as rows: license, text (one sentence each)."""
    rows = [(name, sentence) for name, sentences in TEMPLATES.items() for sentence in sentences]
    return spark.createDataFrame(rows, "license string, text string")


def _terms(text) -> F.Column:
    """Distinct words and version numbers of a notice, in lower case; 2.0 is the same as 2."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(text), r"(\d)\.0\b", "$1"), F.lit(r"([\p{L}]+(?:-[\p{L}]+)*|\d+(?:\.\d+)*)"), F.lit(1))
    return F.array_distinct(words)


def _versions(terms) -> F.Column:
    """Those terms that may be a licence's version or number of clauses."""
    return F.filter(terms, lambda t: t.rlike(r"^\d(\.\d)?$"))


def match_notices(notices: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Licences similar to each distinct notice (column ``notice``): notice, license, cosine.

    Terms that occur in few of all notices and templates weigh more.  Where both a notice and a template name
    versions or numbers of clauses, they must have one in common.
    """
    sides = notices.select("notice", F.col("copies"), _terms("notice").alias("terms"))
    known = templates.select("license", F.col("text").alias("template"), _terms("text").alias("terms"))
    spread = sides.select("notice", "copies", F.explode("terms").alias("term"))
    wanted = known.select("license", "template", F.explode("terms").alias("term"))
    seen = spread.groupBy("term").agg(F.sum("copies").alias("n")).unionByName(wanted.groupBy("term").agg(F.count("*").alias("n")))
    total = notices.agg(F.sum("copies").alias("n")).select(F.coalesce("n", F.lit(0)).alias("n"))
    idf = materialize(seen.groupBy("term").agg(F.sum("n").alias("n")).select("term", (F.log((total.scalar() + 100) / F.col("n")) + 1).alias("idf")))
    weighted = spread.join(idf, "term")
    norms = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("norm"))
    template_terms = wanted.join(idf, "term")
    template_norms = template_terms.groupBy("license", "template").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("template_norm"))
    shared = weighted.select("notice", "term", "idf").join(template_terms.select("license", "template", "term"), "term")
    own, named = _versions(_terms("notice")), _versions(_terms("template"))
    agree = (F.size(own) == 0) | (F.size(named) == 0) | F.arrays_overlap(own, named)
    return (
        shared.groupBy("notice", "license", "template").agg(F.sum(F.col("idf") ** 2).alias("product"))
        .where(agree).join(norms, "notice").join(template_norms, ["license", "template"])
        .select("notice", "license", (F.col("product") / (F.col("norm") * F.col("template_norm"))).alias("cosine"))
        .where(F.col("cosine") >= min_cosine)
        .groupBy("notice", "license").agg(F.max("cosine").alias("cosine"))
    )


def scan_licenses(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Per file: file_id, path, license, cosine, found_in (``notice``, ``folder`` or null) and license_folder.

    ``files`` has file_id, path (folders split by ``/``) and text.  A notice is a sentence that
    speaks of a licence, also over several lines.  A file has the licence that one of its notices is most similar to;
    of equals the one that more notices resemble, then the first name.  Files
    without one inherit from the nearest folder, their own included, whose licence file (LICENSE,
    COPYING, NOTICE) matched.  Null texts have no notice, null paths inherit nothing; rows that
    repeat a file_id share its notice.  Other columns are not read.
    """
    files = files.select("file_id", "path", "text")
    templates = template_sentences(files.sparkSession) if templates is None else templates
    lines = files.where(F.col("text").rlike(NOTICE)).select("file_id", "path", F.explode(F.split(F.regexp_replace("text", WRAPPED, " "), SENTENCE_END)).alias("line"))
    notices = materialize(lines.where(F.col("line").rlike(NOTICE)).select("file_id", "path", F.trim("line").alias("notice")))
    matched = match_notices(notices.groupBy("notice").agg(F.count("*").alias("copies")), templates)
    own = materialize(
        notices.join(matched, "notice").groupBy("file_id", "path", "license")
        .agg(F.round(F.max("cosine"), 9).alias("cosine"), F.round(F.sum("cosine"), 6).alias("support"))
        .groupBy("file_id", "path")
        .agg(F.min_by(F.struct("license", "cosine"), F.struct(-F.col("cosine"), -F.col("support"), F.col("license"))).alias("own"))
    )
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    folders = (
        own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("license_folder"))
        .agg(F.min_by("own", F.struct(-F.col("own.cosine"), F.col("own.license"))).alias("inherited"))
    )
    # Every folder on the way from a folder with files up to the root, once per folder.
    parts = F.split("folder", "/")
    above = files.select(folder.alias("folder")).where("folder is not null").distinct().select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    ).select("folder", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("license_folder"))
    nearest = above.join(folders, "license_folder").groupBy("folder").agg(
        F.max_by(F.struct("license_folder", "inherited"), "depth").alias("nearest")
    )
    own_notice = own.groupBy(F.col("file_id").alias("own_id")).agg(F.min_by("own", F.struct(-F.col("own.cosine"), F.col("own.license"))).alias("own"))
    rows = files.select("file_id", "path", folder.alias("folder"))
    return (
        rows.join(own_notice, rows["file_id"].eqNullSafe(own_notice["own_id"]), "left").join(nearest, "folder", "left")
        .select(
            "file_id", "path",
            F.coalesce("own.license", "nearest.inherited.license").alias("license"),
            F.coalesce("own.cosine", "nearest.inherited.cosine").alias("cosine"),
            F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "folder").alias("found_in"),
            F.when(F.col("own").isNull(), F.col("nearest.license_folder")).alias("license_folder"),
        )
    )
