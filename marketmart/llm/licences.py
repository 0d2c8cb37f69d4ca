"""Licence statements in documents, by the Dice coefficient over word bigrams.

A text is cut at line ends and sentence ends.  Every run of neighbouring pieces is normalised
(lower case, only letters and digits) and compared with licence templates: 2 * common bigrams /
(bigrams of both), each distinct bigram counting once.  So a notice is found as a line of its own,
wrapped over several lines, or between other sentences.

A run can reach the threshold t with a template only if its bigrams number between t / (2 - t) and
(2 - t) / t times those of the template; other runs are never compared.  By the same bound the text must
hold t / (2 - t) of the template's bigrams, which rules out most texts before any run is formed.

Of runs that overlap, the most similar one is reported; of equally similar ones the longest, then the
first, then the one whose licence comes first by name.  Templates are few and fixed; they stand in the
plan as constants.  Null and empty texts match nothing, repeated rows give repeated results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables

THRESHOLD = 0.8
# White space after the end of a sentence or clause.
PIECE_END = r"(?<=[.!?:;])\s+"

# Notices by which texts state their licence, and short licences in full, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template."""
    words = re.findall("[a-z0-9]+", text.lower())
    return sorted({" ".join(pair) for pair in zip(words, words[1:])})


def _let(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def _pairs(words: Column) -> Column:
    """The bigram that starts at each word but the last."""
    following = F.slice(words, 2, F.size(words))
    # the last word has none after it
    return F.slice(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), 1, F.size(following))


def _similar_runs(template: Column, pairs: Column, begins: Column, threshold: float) -> Column:
    """array<struct<similarity, words, place, licence, first, last>>: for each piece that holds a bigram of
    the template, the best run that begins there.  ``begins`` holds the place of each piece's first word,
    from 1 on, and at its end the place after the last word."""
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    known, pieces = template["bigrams"], F.size(begins) - 1
    common = lambda part: F.size(F.array_intersect(part, known))

    def run(first: Column, last: Column) -> Column:
        begin, end = begins[first - 1], begins[last]
        return _let(F.array_distinct(F.slice(pairs, begin, end - begin - 1)), lambda own: F.struct(
            (2.0 * common(own) / (F.size(own) + F.size(known))).alias("similarity"),
            (end - begin).alias("words"), (-begin).alias("place"), template["licence"].alias("licence"),
            first.alias("first"), last.alias("last")))

    def best(first: Column) -> Column:
        # every piece has a word, so a run of so many pieces is long enough
        reach = F.least(pieces, first + F.ceil(template["words"] * high).cast("int"))
        fits = F.filter(F.sequence(first, reach), lambda last: (begins[last] - begins[first - 1] - 1).between(
            F.size(known) * low, template["words"] * high))
        return F.array_max(F.transform(fits, lambda last: run(first, last)))

    starts = F.filter(F.sequence(F.lit(1), pieces), lambda n: common(
        F.slice(pairs, begins[n - 1], begins[n] - begins[n - 1])) > 0)
    return F.filter(F.transform(starts, best), lambda r: r["similarity"] >= threshold)


def _apart(runs: Column) -> Column:
    """The best runs of which no two overlap."""
    none = F.slice(runs, 1, 0)
    return F.aggregate(F.sort_array(runs, asc=False), none, lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["first"] <= r["last"]) & (r["first"] <= k["last"])), kept)
        .otherwise(F.concat(kept, F.array(r))))


def _statements(text: Column, threshold: float, templates: list[tuple[str, str]]) -> Column:
    known = [(name, template_bigrams(t), len(re.findall("[a-z0-9]+", t.lower()))) for name, t in templates]
    low = threshold / (2 - threshold)
    constants = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, b)).alias("bigrams"),
                                   F.lit(n).alias("words")) for name, b, n in known])
    every = sorted({b for _, bigrams, _ in known for b in bigrams})

    def compared(pieces: Column, likely: Column) -> Column:
        firsts = F.flatten(F.transform(pieces["words"], lambda p: F.transform(p, lambda _, k: k == 0)))
        begins = F.concat(F.filter(F.transform(firsts, lambda f, k: F.when(f, k + 1)), lambda k: k.isNotNull()),
                          F.array(F.size(firsts) + 1))
        runs = _let(_pairs(F.flatten(pieces["words"])), lambda pairs: _let(begins, lambda b: _apart(F.flatten(
            F.transform(likely, lambda t: _similar_runs(t, pairs, b, threshold))))))
        return F.array_sort(F.transform(runs, lambda r: F.struct(
            pieces[r["first"] - 1]["line"].alias("line"), pieces[r["last"] - 1]["line"].alias("last_line"),
            r["licence"].alias("licence"), r["similarity"].alias("similarity"))))

    # the whole text has the bigrams of all its runs; only texts with enough of them are cut into pieces
    held = _let(F.split(F.lower(text), "[^a-z0-9]+"), lambda words: F.filter(_pairs(words), lambda b: b.isin(every)))
    likely = _let(F.array_distinct(held), lambda own: F.when(F.size(own) >= min(len(b) for _, b, _ in known) * low, F.filter(
        constants, lambda t: F.size(F.array_intersect(own, t["bigrams"])) >= F.size(t["bigrams"]) * low)))
    return _let(likely, lambda found: F.when(F.size(found) > 0, _let(_pieces(text), lambda p: compared(p, found))))


def _pieces(text: Column) -> Column:
    """array<struct<line, words>>: the normalised words of each piece that has any, and its line."""
    lines = F.transform(F.split(F.lower(text), "\n"), lambda line, n: F.transform(
        F.split(line, PIECE_END), lambda piece: F.struct(
            (n + 1).alias("line"), F.array_remove(F.split(piece, "[^a-z0-9]+"), "").alias("words"))))
    return F.filter(F.flatten(lines), lambda p: F.size(p["words"]) > 0)


def scan(docs: DataFrame, threshold: float = THRESHOLD,
         templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id and ``statements``: array<struct<line, last_line, licence, similarity>>, the parts of the text
    that are similar to a template, with the lines they stand on (from 1 on)."""
    found = _statements(F.coalesce(F.col("text"), F.lit("")), threshold, templates)
    return docs.select("doc_id", F.coalesce(found, F.array().cast(
        "array<struct<line:int,last_line:int,licence:string,similarity:double>>")).alias("statements"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan(tables.read(spark, source_dir, "documents")).select(
        "doc_id", F.array_sort(F.array_distinct("statements.licence")).alias("licences"), "statements")
