"""Licence notices in texts, by Dice similarity of word bigrams.

A notice is rarely a whole document, so a text's lines are compared, and the whole text too. Both sides are normalised:
letters in lower case, everything else but letters and digits as a space. Similarity is twice the number of different
bigrams that both hold, over the number of bigrams in both. With b bigrams in a template, only passages with between
b * t / (2 - t) and b * (2 - t) / t bigrams can reach the similarity t, so most passages are set aside by their number
of words, before any bigram is built.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common licence notices as they stand in files: name and wording.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 file header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "BSD-2-Clause": "Use of this source code is governed by the BSD 2-Clause License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
NEW_LINE = r"\r\n|[\n\r]"


def template_table(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """Each notice's word bigrams; a notice needs two words."""
    raw = docs.sparkSession.createDataFrame(list(notices.items()), "license string, wording string")
    words = F.split(F.trim(F.regexp_replace(F.lower("wording"), r"[^\p{L}\p{N}]+", " ")), " ")
    return raw.select("license", words.alias("words")).where(F.size("words") > 1).select("license", _bigrams(F.col("words")).alias("template"))


def _bigrams(words: Column) -> Column:
    """Pairs of neighbouring words."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))


def find_licenses(
    docs: DataFrame, *, notices: dict[str, str] | None = None, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every licence notice in every whole text.

    Returns one row for each passage and its most similar template (ties: the first name): ``id_column``, line (from 1;
    0 for a whole text of several lines), passage, license and similarity. Texts without a notice, NULL and empty texts
    give no row; repeated rows repeat their results. Other columns are ignored. ``notices`` is a small table of the
    caller's; its bigrams travel with the query.
    """
    notices = NOTICES if notices is None else notices
    templates = sorted((r["license"], r["template"]) for r in template_table(docs, notices).collect())
    reach = (2 - similarity) / similarity
    bounds = [(math.ceil(len(t) / reach - 1e-9), math.floor(len(t) * reach + 1e-9)) for _, t in templates]
    fewest, most = min((low for low, _ in bounds), default=1), max((high for _, high in bounds), default=0)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n\r]+", " ")
    worded = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).select(
        "id", text.alias("text"), F.transform(F.split(plain, NEW_LINE), lambda x: F.split(F.trim(x), " ")).alias("lines"),
    )
    single = F.transform("lines", lambda x, i: F.struct((i + 1).alias("line"), x.alias("words")))
    whole = F.struct(F.lit(0).alias("line"), F.filter(F.flatten("lines"), lambda w: w != "").alias("words"))
    passages = F.concat(single, F.when(F.size("lines") > 1, F.array(whole)).otherwise(F.slice(F.array(whole), 1, 0)))
    sized = F.filter(passages, lambda x: (F.size(x["words"]) - 1).between(fewest, most))
    paired = F.transform(sized, lambda x: F.struct(x["line"].alias("line"), _bigrams(x["words"]).alias("pairs")))
    # A passage must share enough bigrams with all templates together before it is compared with each.
    vocabulary = F.array(*map(F.lit, sorted({b for _, t in templates for b in t})))
    shortest = min((len(t) for _, t in templates), default=0)
    near = F.filter(paired, lambda x: 2 * F.size(F.array_intersect(x["pairs"], vocabulary)) >= similarity * (F.size(x["pairs"]) + shortest))
    # explode() drops texts without passages here. A filter would be pushed down with all that it is computed from.
    original = lambda line: F.when(line == 0, F.col("text")).otherwise(F.get(F.split("text", NEW_LINE), line - 1))
    found = worded.select("id", F.explode(F.transform(near, lambda x: F.struct(x["line"].alias("line"), original(x["line"]).alias("passage"), x["pairs"].alias("pairs")))).alias("at")).select("id", "at.*")

    scored = [F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("order"), F.lit("").alias("license"))]
    for i, ((name, template), (low, high)) in enumerate(zip(templates, bounds, strict=True)):
        dice = 2.0 * F.size(F.array_intersect("pairs", F.array(*map(F.lit, template)))) / (F.size("pairs") + len(template))
        scored.append(F.when(F.size("pairs").between(low, high), F.struct(dice.alias("similarity"), F.lit(-i).alias("order"), F.lit(name).alias("license"))))
    best = F.filter(F.array(F.array_max(F.array(*scored))), lambda x: x["similarity"] >= similarity)
    return found.select("id", "line", "passage", F.explode(best).alias("best")).select(F.col("id").alias(id_column), "line", "passage", "best.license", "best.similarity")
