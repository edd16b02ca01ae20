"""License scans: sparse TF-IDF cosine to templates, then inheritance by directory.

Whole files and the comment headers of source files are compared with full
license texts; single lines and paragraphs are compared with short notices. A
file without a license of its own takes that of the nearest directory above it
that holds a license file. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import stored

MIN_COSINE = 0.6

# Notices and titles by SPDX identifier.
NOTICES = (
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law the author has waived all copyright, CC0 1.0 Universal."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation; either version 2 of the"
        " License, or (at your option) any later version.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version.",
    ),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

_WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
_COMMENT = r"^[ \t]*(#|//|/?\*|--|;|%)"
# A line with nothing but comment marks parts paragraphs like an empty one.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*+\n"
_LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.\-_].*)?$"


def license_texts() -> list[tuple[str, str]]:
    """The full license texts that come with the library, by SPDX identifier."""
    folder = resources.files(__package__) / "license_texts"
    files = sorted((p for p in folder.iterdir() if p.name.endswith(".txt")), key=lambda p: p.name)
    return [(p.name.removesuffix(".txt"), p.read_text()) for p in files]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _line_and_paragraph_words(files: DataFrame) -> DataFrame:
    """``path, words``: every line, and every paragraph where it is more than one line."""
    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", _PARAGRAPH_BREAK), lambda part: F.contains(part, F.lit("\n")))
    units = files.select("path", F.explode(F.concat(lines, paragraphs)).alias("unit"))
    return units.select("path", _words(F.col("unit")).alias("words"))


def _text_and_header_words(files: DataFrame) -> DataFrame:
    """``path, words``: every whole text, and its leading comment lines where it has some."""
    lines = F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(_COMMENT)), False)
    header = F.when((code > 1), F.array_join(F.slice(lines, 1, code.cast("int") - 1), "\n"))
    units = files.select("path", F.explode(F.array_compact(F.array("text", header))).alias("unit"))
    return units.select("path", _words(F.col("unit")).alias("words"))


def _word_counts(files: DataFrame) -> DataFrame:
    """``word, lines``: in how many lines each word stands; the empty word counts all lines."""
    line = files.select(F.explode(F.split("text", "\n")).alias("line"))
    words = F.array_append(F.array_distinct(_words(F.col("line"))), F.lit(""))
    return line.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("lines"))


def _template_vectors(
    templates: list[tuple[str, str]], weight: dict[str, float]
) -> list[tuple[str, dict[str, float]]]:
    """Each template's identifier and its weighted words, scaled to length one."""
    vectors = []
    for name, text in templates:
        counts = Counter(re.findall(_WORD, text.lower()))
        parts = {word: (1 + math.log(n)) * weight[word] for word, n in sorted(counts.items())}
        length = math.sqrt(sum(part * part for part in parts.values()))
        vectors.append((name, {word: part / length for word, part in parts.items()}))
    return vectors


def _may_reach(words: Column, vectors: list[tuple[str, dict[str, float]]]) -> Column:
    """False only for words whose cosine to every template is below ``MIN_COSINE``.

    A cosine of c takes words that hold c² of the template's squared length. The
    template's lightest words hold half of that at most, so the other half must
    come from the heavy ones, which takes some least number of them.
    """
    half = MIN_COSINE**2 / 2
    heavy_words, gates = [], {}
    for _, parts in vectors:
        heavy, rest = [], 1.0
        for word, part in sorted(parts.items(), key=lambda item: -item[1]):
            if rest <= half:
                break
            heavy.append(word)
            rest -= part * part
        least, held = 0, 0.0
        while held < half - 1e-6:
            held += parts[heavy[least]] ** 2
            least += 1
        heavy_words += heavy
        gates[" ".join(heavy)] = least

    def shares(heavy: str, least: int) -> Column:
        return F.size(F.array_intersect(words, F.split(F.lit(heavy), " "))) >= least

    near = F.lit(False)
    for heavy, least in gates.items():
        near = near | shares(heavy, least)
    return shares(" ".join(sorted(set(heavy_words))), min(gates.values())) & near


def _scores(
    units: DataFrame, templates: list[tuple[str, str]], counts: DataFrame, weight: dict[str, float], total: int
) -> DataFrame:
    """``path, license, cosine`` of every unit and template that reach ``MIN_COSINE``."""
    vectors = _template_vectors(templates, weight)
    # Rows that repeat a file or share its path may repeat a unit.
    near = units.where(_may_reach(F.col("words"), vectors)).distinct()
    near = stored(near.withColumn("unit", F.monotonically_increasing_id()), "license-candidates")
    inverse = 1 + F.log(F.lit(1.0 + total) / (1 + F.col("lines")))
    weighted = stored(
        near.select("unit", F.explode("words").alias("word"))
        .groupBy("unit", "word")
        .agg(F.count("*").alias("times"))
        .join(counts, "word")
        .select("unit", "word", ((1 + F.log("times")) * inverse).alias("part")),
        "license-candidate-words",
    )
    lengths = weighted.groupBy("unit").agg(F.sqrt(F.sum(F.col("part") * F.col("part"))).alias("length"))
    words = units.sparkSession.createDataFrame(
        [(n, name, word, part) for n, (name, parts) in enumerate(vectors) for word, part in parts.items()],
        "template int, license string, word string, share double",
    )
    return (
        weighted.join(F.broadcast(words), "word")  # the templates' words, a fixed table
        .groupBy("unit", "template", "license")
        .agg(F.sum(F.col("part") * F.col("share")).alias("dot"))
        .join(lengths, "unit")
        .withColumn("cosine", F.least(F.lit(1.0), F.round(F.col("dot") / F.col("length"), 9)))
        .where(F.col("cosine") >= MIN_COSINE)
        .join(near.select("unit", "path"), "unit")
        .select("path", "license", "cosine")
    )


def file_licenses(files: DataFrame) -> DataFrame:
    """``path, license, cosine``: the best template of each file that reaches ``MIN_COSINE``.

    A word weighs one plus the logarithm of its count in the compared text,
    times how rare it is among all lines of ``files``. A full license text goes
    before a notice, as license texts quote notices of others. Equal scores go to
    the first identifier in order.
    """
    texts = license_texts()
    counts = stored(_word_counts(files), "license-word-counts")
    vocabulary = {word for _, text in (*NOTICES, *texts) for word in re.findall(_WORD, text.lower())}
    known = files.sparkSession.createDataFrame([(word,) for word in ["", *sorted(vocabulary)]], "word string")
    # One row per template word at most.
    found = {row.word: row.lines for row in counts.join(F.broadcast(known), "word").collect()}
    total = found.get("", 0)
    weight = {word: 1 + math.log((1 + total) / (1 + found.get(word, 0))) for word in vocabulary}

    full = _scores(_text_and_header_words(files), texts, counts, weight, total)
    notices = _scores(_line_and_paragraph_words(files), list(NOTICES), counts, weight, total)
    scored = full.withColumn("kind", F.lit(0)).union(notices.withColumn("kind", F.lit(1)))
    best = F.min(F.struct("kind", (-F.col("cosine")).alias("order"), "license")).alias("best")
    return scored.groupBy("path").agg(best).select(
        "path", "best.license", (-F.col("best.order")).alias("cosine")
    )


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """``path, license, cosine, license_path`` for every distinct path of ``files``.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``.
    ``license_path`` names the file the license comes from: the file itself, or
    a ``LICENSE`` or ``COPYING`` file in the nearest directory above that has
    one with a known license. Without any, license, cosine and ``license_path``
    are null. Rows that share a path count as one file with all their lines;
    a null path inherits nothing.
    """
    own = stored(file_licenses(files), "file-licenses")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    declared = (
        own.where(name.rlike(_LICENSE_FILE))
        .groupBy(_folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct("path", "license", "cosine")).alias("declared"))
    )
    # Directories are far fewer than files, so the walk upwards starts from them.
    folders = files.select(_folder(F.col("path")).alias("folder")).dropna().distinct()
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = F.transform(depths, lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    inherited = (
        folders.select("folder", F.posexplode(above).alias("depth", "above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max_by("declared", "depth").alias("declared"))
    )
    paths = files.select("path").distinct()
    found = paths.join(
        own.select(F.col("path").alias("own_path"), "license", "cosine"),
        F.col("path").eqNullSafe(F.col("own_path")),
        "left",
    ).join(inherited, _folder(F.col("path")) == F.col("folder"), "left")
    mine = F.col("license").isNotNull()
    return found.select(
        "path",
        F.coalesce("license", "declared.license").alias("license"),
        F.coalesce("cosine", "declared.cosine").alias("cosine"),
        F.when(mine, F.col("path")).otherwise(F.col("declared.path")).alias("license_path"),
    )
