"""Licences of files, by their headers and by the directories they lie in.

Whole licence files, header comments, and the paragraphs and lines that speak
of a licence are compared with full licence texts, standard headers and usual
wordings by the cosine of sparse TF-IDF vectors. A file without a licence of its own inherits that of
the licence file in its nearest ancestor directory. DataFrame operations only.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.session import materialize

# Usual wordings, by licence identifier.
WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the software without restriction."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": ["This source code form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
}

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GNU_ONLY = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} as published by the Free Software Foundation."
GNU_NAMES = {"GPL": ("General Public License", ["2.0", "3.0"]), "LGPL": ("Lesser General Public License", ["2.1", "3.0"]), "AGPL": ("Affero General Public License", ["3.0"])}
# Standard headers of source files.
HEADERS = {
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,
        You can obtain one at http://mozilla.org/MPL/2.0/."""
    ],
    **{f"{short}-{v}": [form.format(name, v.removesuffix(".0")) for form in (GNU, GNU_ONLY)] for short, (name, versions) in GNU_NAMES.items() for v in versions},
}
# Creative Commons licences by the title of their texts, which differ in little else.
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _templates() -> dict[str, list[str]]:
    """Wordings, headers, full texts and SPDX forms of every licence."""
    found = {name: list(texts) for name, texts in WORDINGS.items()}
    for name, texts in HEADERS.items():
        found.setdefault(name, []).extend(texts)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    # The Affero text is the general one under its own name, but for one section.
    found["AGPL-3.0"].append(re.sub(r"(?i)GNU General", "GNU Affero General", found["GPL-3.0"][-1]))
    for short, title in CREATIVE.items():
        found.setdefault(f"CC-{short}-4.0", []).append(f"Creative Commons {title} 4.0 International Public License")
    for name, texts in found.items():
        endings = ["", "-only", "-or-later"] if "GPL" in name else [""]
        texts.extend(f"SPDX-License-Identifier: {name}{ending}" for ending in endings)
    return found


TEMPLATES = _templates()

# A passage with one of these speaks of a licence.
SIGNS = r"(?i)licen[cs]|spdx|permission is hereby|public domain|redistribution and use|permission to use"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
TERMS = r"[\p{L}\p{N}]+(?:\.[\p{N}]+)*"
LEAST_COSINE = 0.7


def _terms(passages: DataFrame) -> DataFrame:
    """(id, term, n): how often each term occurs in a passage."""
    words = passages.select("id", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(TERMS), F.lit(0))).alias("term"))
    return words.groupBy("id", "term").agg(F.count("*").alias("n"))


def template_cosines(passages: DataFrame, templates: dict[str, list[str]]) -> DataFrame:
    """The template nearest to each ``passage`` that shares a term with any:
    (id, license, score); ties go to the first name. ``id`` tells passages
    apart. Document frequencies are counted over the templates, so that a
    passage's score does not depend on the other files."""
    spark = passages.sparkSession
    rows = [(k, text, name) for k, (name, text) in enumerate((name, text) for name, texts in templates.items() for text in texts)]
    named = spark.createDataFrame(rows, "id long, passage string, license string")
    known = materialize(_terms(named), "template-terms")
    rarity = known.groupBy("term").agg(F.log((1 + F.lit(len(rows))) / (1 + F.count("*"))).alias("idf"))
    unseen = F.log(F.lit(1.0 + len(rows)))

    def weighted(terms: DataFrame) -> DataFrame:
        return terms.join(F.broadcast(rarity), "term", "left").select("id", "term", (F.col("n") * (F.coalesce("idf", unseen) + 1)).alias("w"))

    def norms(weights: DataFrame) -> DataFrame:
        return weights.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))

    own = weighted(known)
    own = own.join(norms(own), "id").join(named.select("id", "license"), "id").select(F.col("id").alias("template"), "license", "term", (F.col("w") / F.col("norm")).alias("v"))
    own = materialize(own, "template-weights")
    weights = materialize(weighted(_terms(passages.dropDuplicates(["id"]))), "passage-weights")
    scores = weights.join(F.broadcast(own), "term").groupBy("id", "template", "license").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    best = scores.groupBy("id").agg(F.min(F.struct((-F.col("dot")).alias("order"), "license")).alias("best"))
    return best.join(norms(weights), "id").select("id", "best.license", F.round(-F.col("best.order") / F.col("norm"), 9).alias("score"))


def _passages(path: Column, text: Column) -> Column:
    """What may state a file's licence: its lines, paragraphs and comments, and all of a licence file."""
    parts = F.concat(
        F.split(text, "\n"),
        # Paragraphs end at lines without letters and digits.
        F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)"),
        # A run of comment lines, from the start of the text or the line of code before it on.
        F.split(text, r"\n(?=[ \t]*[^\s#/;%*-])"),
        F.regexp_extract_all(text, F.lit(r"(?s)/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\""), F.lit(0)),
    )
    speaking = F.filter(parts, lambda x: x.rlike(SIGNS))
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    found = F.array_distinct(F.transform(F.concat(speaking, whole), lambda x: F.trim(x)))
    return F.when(text.rlike(SIGNS) | path.rlike(LICENCE_FILE), found).otherwise(F.array().cast("array<string>"))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """Licence of every file: (path, license, score, origin, licensed_by).

    ``files`` has path and text. ``origin`` is ``header`` if a passage of the
    file itself comes near enough to a template (the longest such passage
    counts, as it says most), ``inherited`` if the licence comes from a licence
    file in the nearest directory above, whose path ``licensed_by`` gives, and
    ``none`` otherwise. Of several licence files in a directory the nearest to
    its template counts, then the first path. Null and empty texts have no
    passage; null paths inherit nothing. Each input row gives one row.
    """
    path, text = F.coalesce("path", F.lit("")), F.coalesce("text", F.lit(""))
    found = materialize(files.select("path", _passages(path, text).alias("passages"), F.xxhash64("path", "text").alias("file")), "license-passages")
    passages = found.where(F.size("passages") > 0).select("file", F.explode("passages").alias("passage")).withColumn("id", F.xxhash64("passage"))
    near = template_cosines(passages.select("id", "passage"), templates).where(F.col("score") >= least)
    sized = passages.select("file", "id", F.length("passage").alias("size"))
    own = sized.join(near, "id").groupBy("file").agg(F.max(F.struct("size", "score", "license")).alias("own"))
    marked = materialize(found.select("path", "file").join(own, "file", "left").select("path", "own.license", "own.score"), "license-headers")

    # The directory of a licence file, and for each other file its directories from the root down.
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    given = marked.where(F.col("path").rlike(LICENCE_FILE) & F.col("license").isNotNull())
    given = given.groupBy(folder.alias("folder")).agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "license")).alias("g"))
    bare = marked.where("license is null and path is not null").select(folder.alias("of")).distinct()
    parts = F.split("of", "/")
    above = bare.select("of", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder")).distinct()
    nearest = above.join(given, "folder").groupBy("of").agg(F.max(F.struct(F.length("folder").alias("depth"), "g")).alias("n"))
    result = marked.withColumn("of", F.when(F.col("license").isNull(), folder)).join(nearest, "of", "left")
    origin = F.when(F.col("license").isNotNull(), "header").when(F.col("n").isNotNull(), "inherited").otherwise("none")
    return result.select("path", F.coalesce("license", "n.g.license").alias("license"), F.coalesce("score", -F.col("n.g.order")).alias("score"), origin.alias("origin"), F.col("n.g.path").alias("licensed_by"))
