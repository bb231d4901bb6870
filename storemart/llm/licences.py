"""Find licence notices in texts by comparing normalised passages with templates.

A passage is a line, a sentence, a paragraph or the whole text. Its word pairs and a
template's are compared by the Dice coefficient. Passages without any word that
a match must hold, and those whose number of pairs rules out a match with every
template, are dropped before any comparison. Everything runs as built-in Spark
expressions.
"""

from __future__ import annotations

import re
from itertools import groupby
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.7

# Usual wordings of licence notices: (SPDX identifier, text).
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
     "language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
     "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
     "to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

# Words too frequent in any prose to point at a notice.
COMMON_WORDS = frozenset("a all an and any are as at be by can either file files following for free from in is it may not obtain of on or person "
                         "provided see that the these this to under use used version with without work writing you your".split())


def word_pairs(text: str) -> list[str]:
    """Distinct neighbouring words of a text, numbers left out, as :func:`pairs_of` finds them."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def pairs_of(passage: Column) -> Column:
    """Distinct neighbouring words of a passage, lower-case, without punctuation and numbers."""
    words = F.split(F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}]+", " ")), " ")
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(before, after, lambda a, b: F.concat(a, F.lit(" "), b)))


def telling_pairs(pairs: list[str], similarity: float) -> list[str]:
    """So many of a template's pairs that every passage similar to it holds at least one; those with the longest uncommon words."""
    needed = ceil(len(pairs) * similarity / (2 - similarity))
    return sorted(pairs, key=lambda pair: (len(mark_of(pair)), pair), reverse=True)[: len(pairs) - needed + 1]


def mark_of(pair: str) -> str:
    """The longer word of a pair that is not common; empty if both are."""
    return max((w for w in pair.split() if w not in COMMON_WORDS), key=len, default="")


def holds_mark(passage: Column, pairs: list[str]) -> Column:
    """Whether a word of a passage starts like the mark of any of the pairs, a condition for holding a pair that needs no splitting."""
    marks = {mark_of(pair) for pair in pairs}
    stems = sorted(m for m in marks if not any(other != m and m.startswith(other) for other in marks))
    by_letter = [f"{letter}(?:{'|'.join(m[1:] for m in own)})" for letter, own in groupby(stems, key=lambda m: m[:1])]
    return F.lower(passage).rlike(f"(?<![a-z])(?:{'|'.join(by_letter)})")


def find_licences(
    documents: DataFrame, templates=TEMPLATES, similarity: float = SIMILARITY, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licence notices of every text: ``doc_id``, ``licence`` and the best ``similarity``.

    One row per document and licence. Where a passage resembles several
    templates, the most similar one counts, the first in the alphabet on a tie.
    Texts without a notice, null and empty ones included, give no row. Repeated
    rows count as one document.
    """
    known = [(name, word_pairs(body)) for name, body in templates]
    low, high = similarity / (2 - similarity), (2 - similarity) / similarity
    fewest = ceil(min(len(p) for _, p in known) * low)
    most = floor(max(len(p) for _, p in known) * high)
    telling = sorted({p for _, pairs in known for p in telling_pairs(pairs, similarity)})
    options = F.array(*[
        F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(len(pairs)).alias("n")) for name, pairs in known
    ])

    body = F.regexp_replace(F.col(text), "\r\n?", "\n")
    paragraphs = F.split(body, r"\n\s*\n")
    # Paragraphs and texts of one line are among the lines already.
    longer = F.filter(F.array_union(paragraphs, F.array(body)), lambda p: p.contains("\n"))
    # A notice may share its line with other sentences, or run over several lines.
    sentences = F.array_union(F.split(body, r"(?<=[.!?])\s+|\n"), F.split(body, r"(?<=[.!?])\s+"))
    passages = documents.where(holds_mark(F.col(text), telling)).select(F.col(id_column).alias("doc_id"), F.explode(F.array_union(F.array_union(F.split(body, "\n"), sentences), longer)).alias("passage"))
    gaps = F.length("passage") - F.length(F.translate("passage", " \n\t", ""))
    # Exploding a one-element array computes the pairs once for all conditions.
    fits = lambda found: F.size(found).between(fewest, most) & F.arrays_overlap(found, F.array(*map(F.lit, telling)))
    sized = passages.where((gaps >= fewest) & holds_mark(F.col("passage"), telling)).select("doc_id", F.explode(F.filter(F.array(pairs_of(F.col("passage"))), fits)).alias("found"))
    fitting = F.filter(options, lambda t: (F.size("found") >= t["n"] * low) & (F.size("found") <= t["n"] * high))
    rated = F.transform(fitting, lambda t: F.struct(
        (-2 * F.size(F.array_intersect(F.col("found"), t["pairs"])) / (F.size("found") + t["n"])).alias("distance"), t["licence"].alias("licence")
    ))
    best = sized.select("doc_id", F.array_min(rated).alias("best")).where(F.col("best.distance") <= -similarity)
    return best.groupBy("doc_id", F.col("best.licence").alias("licence")).agg((-F.min("best.distance")).alias("similarity"))
