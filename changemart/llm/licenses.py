"""Find the licence of every file.

Passages that speak of a licence are compared with the usual wordings by the
cosine of their TF-IDF vectors, wherever their lines break; licence files are
compared as a whole, SPDX lines identifier by identifier. A file without a licence
of its own takes that of the licence file in the nearest directory above it. A notice
that reserves all rights is such a licence of its own, unless the file also grants
another, and so is one that names a licence without a known wording.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.llm.steps import written

#: The licence of files whose notice reserves all rights; SPDX has no identifier for it.
RESERVED = "reserved"
#: The licence of files that name one whose wording is not known.
OTHER = "other"
# What licences are called in titles and notices, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}
# The usual header of files under a GNU licence.
GNU_HEADER = (
    "redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
# Usual wordings of common licences, by SPDX identifier: short notices and the opening of the text.
WORDINGS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License.",
        "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    ),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        GNU_HEADER.format("General Public", "2"),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        GNU_HEADER.format("General Public", "3"),
    ),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999", GNU_HEADER.format("Lesser General Public", "2.1")),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        GNU_HEADER.format("Lesser General Public", "3"),
    ),
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007", GNU_HEADER.format("Affero General Public", "3")),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    RESERVED: ("All rights reserved.", "Copyright. All rights reserved.", "Unauthorized copying of this file, via any medium, is strictly prohibited."),
}
# Between two words may stand a line break and comment marks.
CUE = re.compile("licen[sc]|copyright|" + "|".join(
    x.replace(" ", r"[\W_]+") for x in ("permission is", "public domain", "redistribution and use", "rights reserved", "unauthorized copying")
), re.I)
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
#: Words on either side of a cue that belong to its passage, at 12 characters each.
AROUND = 24
#: Tasks over which the files of one folder are spread when they inherit.
SPREAD = 16
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([-_][^/.]*([.][0-9]+)?)?([.](txt|md|rst|html?|lesser|lib))?$"
SPDX_LINE = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.I)
#: Stands before the words of an SPDX identifier, so that they are not taken for those of a text.
SPDX = "spdx:"


def terms(words: list[str]) -> Counter:
    """Words and pairs of neighbouring words."""
    return Counter(words) + Counter(map(" ".join, zip(words, words[1:])))


def wordings() -> Iterator[tuple[str, list[str]]]:
    """Words of every text that stands for a licence: its name, a notice with the name, its identifier, its usual wordings."""
    for name, titles in NAMES.items():
        for title in titles:
            yield from ((name, WORD.findall(text.lower())) for text in (title, f"Licensed under the {title}."))
    for name in {**NAMES, **WORDINGS}:
        yield name, [SPDX, *WORD.findall(name.lower())]
    for name, texts in WORDINGS.items():
        yield from ((name, WORD.findall(text.lower())) for text in texts)


WORDING_TERMS = [(name, words, terms(words)) for name, words in wordings()]
VOCABULARY = sorted(set().union(*(counts for *_, counts in WORDING_TERMS)))


def passages(text: str) -> Iterator[list[str]]:
    """The words around every mention of a licence; mentions close together share a passage.

    Only words count, so line breaks and comment marks do not part a notice. Every
    identifier of an SPDX line is a passage of its own.
    """
    for line in SPDX_LINE.finditer(text):
        for identifier in re.split(r"\b(?:OR|AND|WITH)\b|[()]", line[1]):
            if words := WORD.findall(identifier.lower()):
                yield [SPDX, *words]
    reach, start, end = 12 * AROUND, 0, -1
    for cue in CUE.finditer(text):
        if cue.start() - reach > end:
            if end >= 0:
                yield WORD.findall(text[start:end].lower())
            start = max(0, cue.start() - reach)
        end = cue.end() + reach
    if end >= 0:
        yield WORD.findall(text[start:end].lower())


def stretches(words: list[str], places: dict[tuple[str, str], list[int]], wording: list[str]) -> set[tuple[int, int]]:
    """Where in a passage a wording may stand: from where most pairs of words fall into line, with and without words put in."""
    starts = Counter(i - j for j, pair in enumerate(zip(wording, wording[1:])) for i in places.get(pair, ()))
    found = set()
    for start, _ in starts.most_common(3):
        near = [s for s in starts if abs(s - start) <= 6]
        found |= {(max(0, start), start + len(wording)), (max(0, min(near)), max(near) + len(wording))}
    return found


def named_licenses(words: list[str], weight: dict[str, float], rare: float, least: float) -> list[tuple[float, str]]:
    """Licences whose wordings stand in a passage, and their cosines, best first and then by place.

    Of wordings that match the same words only the best counts. ``rare`` weighs terms that no wording has.
    """
    norm = lambda counts: sqrt(sum((n * weight.get(t, rare)) ** 2 for t, n in counts.items())) or 1.0
    places = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    matches = []
    for name, wording, counts in WORDING_TERMS:
        for start, end in stretches(words, places, wording):
            found = terms(words[start:end])
            cosine = sum(n * found[t] * weight[t] ** 2 for t, n in counts.items() if t in found) / norm(found) / norm(counts)
            if cosine >= least:
                matches.append((-round(cosine, 9), start, -len(wording), name, end))
    chosen = []
    for cosine, start, _, name, end in sorted(matches):
        if all(end <= s or e <= start for _, _, s, e in chosen):
            chosen.append((-cosine, name, start, end))
    return [match[:2] for match in chosen]


def names_another(words: list[str]) -> bool:
    """Whether a passage says that something is licensed, whatever the licence."""
    return words[:1] == [SPDX] or ("licensed", "under") in zip(words, words[1:])


def license_scan(files: DataFrame, least: float = 0.6, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Add ``license``, ``basis``, ``cosine`` and ``named`` to the path and all other columns but the text.

    ``basis`` is "own" for a licence found in the file, "inherited" for that of the
    nearest directory above with a licence file, else NULL, like the licence. Of
    several licences in a file the one with the highest cosine counts, then the first;
    ``named`` lists them all. "reserved" counts only if there is no other, since many open
    licences carry that phrase, and "other" stands for a licence that is named, or fills a licence
    file, but has no known wording. Of several licence files in a directory the one with the
    highest cosine counts, then by name.

    A NULL or empty text has no licence of its own; a NULL path inherits none.
    Repeated rows each get their row.
    """
    others = [c for c in files.columns if c != text_col]
    rows = files.select(F.struct(*(F.col(c) for c in others)).alias("row"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [WORD.findall(text.lower())] if text and path and re.search(LICENSE_FILE, path) else list(passages(text or ""))
                for path, text in zip(*(c.to_pylist() for c in batch.columns[1:]))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.list_(pa.string())))], ["row", "path", "passages"])

    kept = rows.schema.fields[:2]
    with_kept = lambda ddl: T.StructType(kept + T.StructType.fromDDL(ddl).fields)
    mentions = written(rows.mapInArrow(cut_out, with_kept("passages array<array<string>>")), "licenses")

    # How many passages hold a term; only terms of the wordings are counted, so the table is small.
    each = mentions.select(F.explode("passages").alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    counts = (
        each.select(F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
        .filter(F.col("term").isin(VOCABULARY))
        .groupBy("term")
        .count()
        .collect()
    )
    total, seen = each.count(), dict(map(tuple, counts))
    weight = {term: log((1 + total) / (1 + seen.get(term, 0))) + 1 for term in VOCABULARY}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = log(1 + total) + 1
        for batch in batches:
            named, best = [], []
            for path, texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = sorted((x for p in texts for x in named_licenses(p, weight, rare, least)), key=lambda x: (x[1] == RESERVED, -x[0]))
                other = any(map(names_another, texts)) or any(texts) and re.search(LICENSE_FILE, path or "")
                if other and not found:
                    found = [(0.0, OTHER)]
                best.append(found[0] if found else (0.0, None))
                named.append(sorted({name for _, name in found if name != RESERVED}))
            columns = [pa.array([name for _, name in best], pa.string()), pa.array([score for score, _ in best], pa.float64()), pa.array(named, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["row", "path", "license", "cosine", "named"])

    own = written(mentions.mapInArrow(compare, with_kept("license string, cosine double, named array<string>")), "licenses")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    licensed = (
        own.filter(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(folder.alias("above"))
        .agg(F.max(F.struct("cosine", "path", "license"))["license"].alias("inherited"))
    )
    # Every folder once, with all folders above it; the longest that has a licence is the nearest.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (
        own.select(folder.alias("folder")).filter("folder is not null").distinct()
        .withColumn("above", F.explode(F.array_distinct(above)))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by("inherited", F.length("above")).alias("inherited"))
    )
    # A folder may hold a large share of all files, so its row is repeated and its files are dealt to the copies.
    nearest = nearest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = own.withColumn("folder", folder).withColumn("part", F.pmod(F.xxhash64("path"), F.lit(SPREAD)).cast("int"))
    return dealt.join(nearest, ["folder", "part"], "left").select(
        *(F.col("row")[c].alias(c) for c in others),
        F.coalesce("license", "inherited").alias("license"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("basis"),
        "cosine",
        "named",
    )
