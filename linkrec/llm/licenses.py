"""Find licence texts and notices in documents, with DataFrame functions only.

Every line of a document, every paragraph and the document as a whole are normalised to lower-case
words and compared with licence templates by the Dice coefficient over word bigrams; a repeated
bigram matches as often as both texts have it. Texts of ``a`` and ``b`` bigrams can reach
coefficient ``t`` only if the smaller number is at least ``t / (2 - t)`` times the larger: a join on
the number of bigrams leaves only the templates of fitting size.

A paragraph is a run of lines that have words, so comment signs may stand between paragraphs. Texts that
are null or have fewer than two words match nothing. Repeated lines are reported each at its own line
number, from 1, and a paragraph at that of its first line; line 0 stands for the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Notices by which texts name their licence, and titles and opening sentences of licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.",
                     "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0-only": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Licensed under CC0 1.0.", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International Public License"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License"],
}


def all_templates() -> dict[str, list[str]]:
    """``TEMPLATES`` and the licences in full, from the folder ``license_texts``."""
    out = {name: list(texts) for name, texts in TEMPLATES.items()}
    for file in files("linkrec.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        out.setdefault(name, []).append(text)
        if name.startswith("BSD"):  # often one paragraph, with the disclaimer as another
            out[name].append(text[text.index("Redistribution"):text.index("THIS SOFTWARE")])
    return out


def words_of(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _bigrams(words: Column) -> Column:
    rest = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))


def _numbered(grams: list[str]) -> list[str]:
    """Each bigram with the number of its occurrence."""
    return [f"{g} {k}" for g, n in Counter(grams).items() for k in range(1, n + 1)]


def _key_words(words: list[str], least: float) -> set[str]:
    """Words of a template of which every text that comes near enough has at least one.

    Such a text shares at least ``least / (2 - least)`` of the template's bigrams; without all of these
    words it would lack more. Long words come first, as few other texts have them.
    """
    left, keys = list(zip(words, words[1:])), set()
    enough = len(left) * least / (2 - least) - 1e-9
    while left and len(left) >= enough:
        count = Counter(w for pair in left for w in set(pair))
        best = max(count, key=lambda w: (len(w) > 4, count[w], w))
        keys.add(best)
        left = [pair for pair in left if best not in pair]
    return keys


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` that computes ``value`` once, however often its functions read it."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs(flags: Column) -> Column:
    """``array<struct<a, b>>``: first and last place, from 0, of every run of true flags."""
    places, last = F.sequence(F.lit(0), F.size(flags) - 1), F.size(flags) - 1
    at = lambda i: F.coalesce(F.get(flags, i), F.lit(False))
    starts = F.filter(places, lambda i: at(i) & ((i == 0) | ~at(i - 1)))
    ends = F.filter(places, lambda i: at(i) & ((i == last) | ~at(i + 1)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _numbered_column(grams: Column) -> Column:
    """``_numbered`` for an array column."""

    def of_sorted(g: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(g) - 1), lambda i: (i == 0) | (F.get(g, i) != F.get(g, i - 1)))
        return _with(first, lambda f: F.flatten(F.transform(f, lambda a, j: F.transform(
            F.sequence(F.lit(1), F.coalesce(F.get(f, j + 1), F.size(g)) - a),
            lambda k: F.concat_ws(" ", F.get(g, a), k.cast("string"))))))

    return _with(F.array_sort(grams), of_sorted)


def _parts(text: Column) -> Column:
    """``array<struct<line, part>>``: the whole text, its lines, and its paragraphs of several lines."""
    part = lambda line, value: F.struct(line.cast("int").alias("line"), value.alias("part"))

    def of_lines(lines: Column) -> Column:
        runs = _with(F.transform(lines, lambda x: x.rlike("[A-Za-z0-9]")), _runs)
        paragraphs = F.transform(F.filter(runs, lambda p: p["a"] < p["b"]), lambda p: part(
            p["a"] + 1, F.array_join(F.slice(lines, p["a"] + 1, p["b"] - p["a"] + 1), "\n")))
        return F.concat(F.transform(lines, lambda x, i: part(i + 1, x)), paragraphs)

    return F.concat(F.array(part(F.lit(0), text)), _with(F.split(text, "\n"), of_lines))


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] | None = None, least: float = LEAST_DICE,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, line, license, dice``: the best template of every line, paragraph or whole text that has one."""
    known, sizes, keys = [], [], set()
    for name, texts in (all_templates() if templates is None else templates).items():
        for text in texts:
            w = words_of(text)
            grams = [" ".join(p) for p in zip(w, w[1:])]
            own = len(grams)
            keys |= _key_words(w, least)
            sizes += [(n, len(known)) for n in range(1, int(own * (2 - least) / least) + 2)
                      if min(n, own) >= least / (2 - least) * max(n, own) - 1e-9]
            known.append((len(known), name, own, sorted(set(grams)), _numbered(grams)))
    spark = docs.sparkSession
    fitting = F.broadcast(spark.createDataFrame(sizes, "n int, template int"))
    table = F.broadcast(spark.createDataFrame(
        known, "template int, license string, size int, grams array<string>, numbered array<string>"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    has_key = lambda words: F.arrays_overlap(words, F.lit(sorted(keys)))
    parts = docs.where(has_key(_words(text))).select(F.col(id_column).alias("doc_id"), F.inline(_parts(text)))
    words = parts.select("doc_id", "line", _words(F.col("part")).alias("words")).where(has_key(F.col("words")))
    met = words.withColumn("n", F.size("words") - 1).join(fitting, "n").join(table, "template")
    own, both = _bigrams(F.col("words")), F.col("n") + F.col("size")
    # Every bigram of the template that the text lacks is missing once at least; few texts pass this.
    most = F.col("size") - F.size("grams") + F.size(F.array_intersect(own, "grams"))
    dice = F.when(2 * most / both >= least, 2 * F.size(F.array_intersect(_numbered_column(own), "numbered")) / both)
    scored = met.withColumn("dice", dice).where(F.col("dice") >= least)
    best = scored.groupBy("doc_id", "line").agg(F.max(F.struct("dice", "license")).alias("best"))
    return best.select("doc_id", "line", "best.license", "best.dice")
