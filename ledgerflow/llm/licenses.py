"""Licences of source files, from notices in their text or from the nearest licensed directory.

Every part of a text that names a licence or a copyright is a notice: the sentence, the
line with the one after it, and the whole block between blank lines, such as a file
header or a paragraph of a licence file. Notices and the usual wordings of each licence are
sparse TF-IDF vectors of their terms, and a notice gets the licence whose wording has the highest
cosine similarity. Files named like a licence speak for their directory; a file
without a notice of its own takes the licence of the nearest directory above it that has one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.joins import settled


def _gnu(title: str, version: str, date: str) -> list[str]:
    """Title, short notice and standard header of a GNU licence."""
    return [
        f"{title} Version {version}",
        f"{title} Version {version}, {date}",
        f"This work is licensed under the {title}, version {version}",
        f"under the terms of the {title} as published by the Free Software Foundation; either version {version} of the License, "
        "or (at your option) any later version",
    ]


#: Usual wordings of common licences: titles, short notices, standard headers and telling clauses.
WORDINGS: dict[str, list[str]] = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Use of this source code is governed by a BSD-style 2-Clause license"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style 3-Clause license",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ],
    "CC-BY-4.0": ["Licensed under the Creative Commons CC BY 4.0 license", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This file is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
}
SPDX_SUFFIXES = ("", "-only", "-or-later")
#: Wordings with the machine-readable line that names each licence.
TEMPLATES = {
    name: [*wordings, *[f"SPDX-License-Identifier: {name}{suffix}" for suffix in (SPDX_SUFFIXES if "GPL" in name else ("",))]]
    for name, wordings in WORDINGS.items()
}
NOTICE = "(?i)licen[cs]e|copyright"
LICENSE_FILE = "(?i)^(licen[cs]e|copying)([.].*)?$"
LEAST_SIMILARITY = 0.6
TERM = "[a-z0-9]+(?:[-.][a-z0-9]+)*"
#: Lines without a letter or digit, such as blank lines in a comment, end a block.
BLOCK_END = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
SENTENCE_END = r"(?<=[.;!?])\s+|\n"


def notices_of(text: Column) -> Column:
    """The distinct notices of a text: sentences, lines with their next one, and blocks that match ``NOTICE``."""
    lines = F.split(text, "\n")
    pairs = lambda found: F.transform(found, lambda line, at: F.when(
        F.rlike(line, F.lit(NOTICE)), F.concat_ws(" ", line, F.get(found, at + 1))))
    parts = F.concat(
        F.filter(F.split(text, SENTENCE_END), lambda part: F.rlike(part, F.lit(NOTICE))),
        F.array_compact(F.element_at(F.transform(F.array(lines), pairs), 1)),
        F.filter(F.split(text, BLOCK_END), lambda part: F.rlike(part, F.lit(NOTICE))),
    )
    return F.when(F.rlike(text, F.lit(NOTICE)), F.array_distinct(parts)).otherwise(F.array().cast("array<string>"))


def _terms(table: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, term, tf)."""
    return table.select(key, F.explode(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)).alias("term")).groupBy(key, "term").agg(
        F.count("*").alias("tf")
    )


def _similar(notices: DataFrame, templates: dict[str, Sequence[str]]) -> DataFrame:
    """Each notice, by its hash, with its most similar licence, if the cosine reaches ``LEAST_SIMILARITY``."""
    known = notices.sparkSession.createDataFrame(
        [(f"{name}\n{n}", wording) for name, wordings in templates.items() for n, wording in enumerate(wordings)],
        "template string, wording string",
    )
    wanted, found = _terms(known, "template", "wording"), _terms(notices, "notice", "part")
    license = F.substring_index("template", "\n", 1)
    # rarity among licences tells them apart; terms that no template has count as the rarest
    rarity = settled(wanted.groupBy("term").agg((F.log(F.lit(len(templates) + 1.0) / F.count_distinct(license)) + 0.1).alias("idf")))
    weighted = lambda t: t.join(rarity, "term", "left").withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.log(F.lit(len(templates) + 1.0)) + 0.1)
    )
    templates_ = settled(weighted(wanted).select("template", "term", F.col("weight").alias("template_weight")))
    template_norm = templates_.groupBy("template").agg(F.sqrt(F.sum(F.col("template_weight") ** 2)).alias("template_norm"))
    terms = weighted(found)
    norm = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return (
        terms.join(templates_, "term")
        .groupBy("notice", "template").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
        .join(norm, "notice").join(settled(template_norm), "template")
        .withColumn("similarity", F.round(F.col("dot") / (F.col("norm") * F.col("template_norm")), 9))
        .filter(F.col("similarity") >= LEAST_SIMILARITY)
        .groupBy("notice").agg(F.max(F.struct("similarity", license.alias("license"))).alias("best"))
    )


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Every row without its text, with license, similarity and ``license_from``.

    ``license_from`` is ``file`` for a notice in the text, the directory for an
    inherited licence (empty for the root), and null if there is none. Among
    several notices the most similar counts, ties going to the later name. Files
    with null paths inherit nothing. Null and empty texts have no notice, long ones are read whole,
    and repeated rows are judged alike. Columns of the added names are replaced.
    """
    parts = notices_of(F.coalesce(F.col(text), F.lit("")))
    hashed = lambda part: F.sha2(part, 256)
    notices = files.select(F.explode(parts).alias("part")).distinct().withColumn("notice", hashed(F.col("part")))
    rows = files.drop("license", "similarity", "license_from").withColumn("_notices", F.transform(parts, hashed)).drop(text)
    best = settled(_similar(notices, templates))
    per_set = settled(
        rows.filter(F.size("_notices") > 0).select("_notices").distinct()
        .select("_notices", F.explode("_notices").alias("notice")).join(best, "notice")
        .groupBy("_notices").agg(F.max("best").alias("_own"))
    )
    judged = rows.join(per_set, "_notices", "left").drop("_notices").withColumn("_dir", _directory(F.col(path)))
    named = F.rlike(F.regexp_extract(F.col(path), "[^/]*$", 0), F.lit(LICENSE_FILE))
    licensed = settled(judged.filter(named & F.col("_own").isNotNull()).groupBy(F.col("_dir").alias("above")).agg(F.max("_own").alias("given")))
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = settled(
        judged.select("_dir").filter(F.col("_dir").isNotNull()).distinct()
        .select("_dir", F.posexplode(above).alias("depth", "above")).join(licensed, "above")
        .groupBy("_dir").agg(F.max(F.struct("depth", "above", "given")).alias("_near"))
    )
    own = F.col("_own").isNotNull()
    return judged.join(inherited, "_dir", "left").withColumns({
        "license": F.coalesce("_own.license", "_near.given.license"),
        "similarity": F.coalesce("_own.similarity", "_near.given.similarity"),
        "license_from": F.when(own, "file").otherwise(F.col("_near.above")),
    }).drop("_dir", "_own", "_near")
