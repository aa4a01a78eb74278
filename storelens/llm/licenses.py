"""Find the licence of every file in a set of repositories.

Licence notices are compared with known licence texts as sparse TF-IDF
vectors. A notice is a line that speaks of a licence, a copyright or a
permission, alone and with the lines after it, as notices often wrap. In a
licence file (LICENSE, COPYING, NOTICE) the title and the whole text are
notices too and count first, as licences quote each other. A file that does
not state a licence of its own inherits the licence of the nearest directory
above it that holds a licence file; directories find that licence by
equi-joins of their paths' prefixes.

A term's weight comes from its number of notices in the corpus; terms of no
template weigh as much as the rarest template term, so they only add to a
notice's length. A template that names its licence's version only matches
notices that name it too. Only DataFrame expressions are used.

Defined results: null paths and texts are allowed; a null path belongs to no
directory, a null text has no notice; without a match a file's licence is null
and its score 0, also where the file, or its directory's licence file, states
a licence that no template knows; equal scores go to the licence first in the
alphabet. Rows that repeat a path each get a result.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

MIN_COSINE = 0.5

#: Short public notices by which some licences are named in files, and openings of licence texts.
TEMPLATES = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Names of licences; each also gives the notice "Licensed under the ...".
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "AFL-3.0": ["Academic Free License version 3.0"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "Artistic-1.0-Perl": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "CDDL-1.1": ["Common Development and Distribution License, Version 1.1"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0"],
    "EUPL-1.1": ["European Union Public Licence v. 1.1"],
    "EUPL-1.2": ["European Union Public Licence v. 1.2"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "MS-PL": ["Microsoft Public License"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "PostgreSQL": ["PostgreSQL License"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Unicode-3.0": ["Unicode License v3"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License, Version 2"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}

_GNU = {
    "AGPL": ("Affero General Public License", ["3.0"]),
    "GFDL": ("Free Documentation License", ["1.1", "1.2", "1.3"]),
    "GPL": ("General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE = r"(?i)licen[cs]e|copyright|permi(t|ssion)|redistribution and use|public domain|\b(A|L)?GPL|\bCC[ -](BY|0)|\bCC0"
#: Opens the full text of a short licence, which may stand at the top of any file.
_OPENING = r"(?i)redistribution and use in|permission (is (hereby )?granted|to use)"
_LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"
#: States a licence, known or not; a copyright line or a hint at the licence file does not.
_STATES = (
    r"(?i)(licen[cs]ed|released|distributed|available|governed|provided|redistribute).*\b(under|by)\b.*(licen[cs]e|terms|GPL|\bCC\b)"
    r"|licen[cs]ed under|licen[cs]e-identifier|permission (is (hereby )?granted|to use)|redistribution and use in|public licen[cs]e"
)
_HINT = r"(?i)\b(see|in|with) (the )?(\w+ )?(licen[cs]e|copying)(\.\w+)?( file\b| for\b)|(licen[cs]e|copying)(\.\w+)? file\b"
_TITLE = r"\A\s*(\S.*(?:\n.*\S.*)?)"
_NO_TITLE = r"(?i)copyright|permission|redistribution"
_WRAPPED_LINES, _SHORT_LICENCE_LINES = 4, 30


def known_licences() -> list[tuple[str, str]]:
    """(licence, text) of all templates: notices, names and identifiers, titles and whole texts."""
    names = {k: list(v) for k, v in NAMES.items()}
    found = list(TEMPLATES)
    for short, (name, versions) in _GNU.items():
        for v in versions:
            own = names.setdefault(f"{short}-{v}", [])
            own += [f"GNU {name}, version {v}", f"GNU {name} v{v}", f"{short} version {v}", f"{short}v{v}"]
            found += [(f"{short}-{v}", f"SPDX-License-Identifier: {short}-{v}-{kind}") for kind in ("only", "or-later")]
            header = f"under the terms of the GNU {name} as published by the Free Software Foundation"
            found += [
                (f"{short}-{v}", f"{header}; either version {v} of the License, or (at your option) any later version"),
                (f"{short}-{v}", f"{header}, version {v}"),
            ]
    names["LGPL-2.0"] = ["GNU Library General Public License, version 2", "GNU Lesser General Public License, version 2", "LGPL version 2"]
    for short, name in _CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            region = "International" if v == "4.0" else "Unported" if v == "3.0" else "Generic"
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"Creative Commons {name} {v} {region} License", f"{name} {v} {region}"]
    for licence, own in names.items():
        found += [(licence, licence), (licence, f"SPDX-License-Identifier: {licence}")]
        found += [(licence, text) for name in own for text in (name, f"Licensed under the {name}")]
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        title = re.match(_TITLE, text)[1]
        found += [(path.stem, text)] + [(path.stem, title)] * (not re.search(_NO_TITLE, title))
    return sorted(set(found))


def _terms(text: Column) -> Column:
    """Words and numbers; ``v2.0``, ``v2`` and ``2`` give the same number."""
    plain = F.regexp_replace(F.lower(text), r"(?<=\d)\.0(?!\.?\d)", "")
    return F.regexp_extract_all(plain, F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), F.lit(0))


def notices(files: DataFrame) -> DataFrame:
    """(file, is_licence_file, states, rank, notice, terms) of every notice in ``files`` (file, name, text).

    ``states`` tells whether it states a licence; notices of a lower ``rank`` count first.
    """
    of_file = F.coalesce(F.col("name").rlike(_LICENCE_FILE), F.lit(False))
    files = files.where(F.col("text").rlike(_NOTICE)).select("file", of_file.alias("is_licence_file"), "text")
    at = F.filter(F.transform(F.split("text", "\n"), lambda s, i: F.when(s.rlike(_NOTICE), i)), lambda i: i.isNotNull())
    lines = files.select("file", "is_licence_file", F.split("text", "\n").alias("lines"), F.explode(at).alias("at"))

    def part(n: int) -> Column:
        return F.array_join(F.slice("lines", F.col("at") + 1, F.lit(n)), "\n")

    def ranked(rank: int, text: Column) -> Column:
        return F.struct(F.lit(rank).alias("rank"), text.alias("text"))

    opening = F.when(part(1).rlike(_OPENING), part(_SHORT_LICENCE_LINES))
    in_lines = F.array(ranked(2, opening), ranked(3, part(1)), ranked(3, part(_WRAPPED_LINES)))
    title = F.regexp_extract("text", _TITLE, 1)
    in_whole = F.array(ranked(0, F.when(~title.rlike(_NO_TITLE), title)), ranked(1, F.col("text")))
    found = lines.select("file", "is_licence_file", F.explode(in_lines).alias("part")).unionByName(
        files.where("is_licence_file").select("file", "is_licence_file", F.explode(in_whole).alias("part"))
    )
    text = F.col("part.text")
    return (
        found.where(text.isNotNull())
        .distinct()
        .select(
            "file",
            "is_licence_file",
            (text.rlike(_STATES) & ~text.rlike(_HINT)).alias("states"),
            "part.rank",
            F.xxhash64(text).alias("notice"),
            _terms(text).alias("terms"),
        )
    )


def best_licences(found: DataFrame, templates: DataFrame, min_cosine: float) -> DataFrame:
    """(file, is_licence_file, licence, score): the template nearest to the notices of each file.

    Files that state a licence without being near a template have a null licence.
    """
    known = templates.select("licence", F.monotonically_increasing_id().alias("template"), _terms(F.col("text")).alias("terms"))
    version = _terms(F.regexp_extract("licence", r"-(\d+\.\d+)", 1))
    known = known.select("licence", "template", F.try_element_at(version, F.lit(1)).alias("version"), F.explode("terms").alias("term"))
    vocabulary = known.select("term").distinct()
    # Equal notices have equal scores, so each is scored once.
    distinct = stored(found.groupBy("notice").agg(F.first("terms").alias("terms"), F.count(F.lit(1)).alias("files")), "notices")
    words = distinct.select("notice", "files", F.explode("terms").alias("term")).groupBy("notice", "files", "term").count()
    words = stored(words, "words")

    total = distinct.agg(F.coalesce(F.sum("files"), F.lit(0)).alias("total"))
    seen = words.join(F.broadcast(vocabulary), "term").groupBy("term").agg(F.sum("files").alias("seen"))
    idf = (
        vocabulary.join(seen, "term", "left")
        .join(F.broadcast(total), F.lit(True))
        .select("term", (F.log((F.col("total") + 1) / (F.coalesce("seen", F.lit(0)) + 1)) + 1).alias("idf"))
    )
    rarest = F.max("idf").over(Window.partitionBy(F.lit(0)))
    idf = F.broadcast(stored(idf.withColumn("rarest", rarest), "weights"))

    is_version = F.coalesce(F.col("term") == F.col("version"), F.lit(False))
    sides = known.groupBy("licence", "template", "term", is_version.alias("is_version")).count().join(idf, "term")
    sides = sides.withColumn("weight", F.col("count") * F.col("idf"))
    norms = sides.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"), F.max("is_version").alias("versioned"))
    sides = F.broadcast(sides.join(norms, "template").select("licence", "template", "term", "weight", "template_norm", "is_version", "versioned"))

    top = idf.agg(F.max("idf").alias("rarest"))
    weighed = words.join(idf.drop("rarest"), "term", "left").join(F.broadcast(top), F.lit(True))
    weighed = weighed.withColumn("own", F.col("count") * F.coalesce("idf", "rarest"))
    norm = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    dots = weighed.join(sides, "term").groupBy("notice", "licence", "template", "template_norm", "versioned")
    dots = dots.agg(F.sum(F.col("own") * F.col("weight")).alias("dot"), F.max("is_version").alias("same_version"))
    dots = dots.where("same_version or not versioned").join(norm, "notice")
    scored = dots.withColumn("score", F.col("dot") / F.col("norm") / F.col("template_norm")).where(F.col("score") >= min_cosine)
    best = scored.groupBy("notice").agg(F.min(F.struct(-F.col("score"), F.col("licence").alias("licence"))).alias("best"))
    nearest = F.when(F.col("best").isNotNull(), F.struct("rank", "best"))
    return (
        found.select("file", "is_licence_file", "states", "rank", "notice")
        .join(best, "notice", "left")
        .groupBy("file", "is_licence_file")
        .agg(F.min(nearest).alias("nearest"), F.max("states").alias("states"))
        .where(F.col("nearest").isNotNull() | F.col("states"))
        .select("file", "is_licence_file", F.col("nearest.best.licence").alias("licence"), (-F.col("nearest.best.col1")).alias("score"))
    )


def licence_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(known_licences(), "licence string, text string")


def scan_licences(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    templates: DataFrame | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """(path, licence, score, inherited_from) of every file; ``inherited_from`` names the directory, if any."""
    parts = F.split("path", "/")
    named = files.select(F.col(path).alias("path"), F.col(text).alias("text")).select(
        "path",
        F.array_join(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), "/").alias("directory"),
        F.element_at(parts, -1).alias("name"),
        "text",
    )
    found = stored(notices(named.withColumn("file", F.struct("path", F.xxhash64("text").alias("version")))), "found")
    own = best_licences(found, templates or licence_templates(files.sparkSession), min_cosine)
    own = stored(own.select("file.*", "is_licence_file", "licence", "score"), "licences")

    parent = F.regexp_replace("path", "/?[^/]*$", "")
    by_directory = (
        own.where("is_licence_file")
        .groupBy(parent.alias("above"))
        .agg(F.min(F.when(F.col("licence").isNotNull(), F.struct(-F.col("score"), F.col("licence").alias("licence")))).alias("best"))
        .select("above", F.col("best.licence").alias("licence"))
    )
    # Stored, so that the join can broadcast it or split the top directories, which every directory looks up.
    by_directory = stored(by_directory, "directories")
    # Each directory looks itself and its ancestors up once; its files follow.
    steps = F.split("directory", "/")
    prefixes = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    above = named.select("directory").where("directory is not null").distinct()
    above = above.select("directory", F.explode(F.array_distinct(prefixes)).alias("above"))
    nearest = above.join(by_directory, "above").groupBy("directory")
    nearest = nearest.agg(F.max(F.struct(F.length("above").alias("depth"), "above", "licence")).alias("near"))

    files = named.select("path", "directory", F.xxhash64("text").alias("version"))
    own = own.select(F.col("path").alias("p"), F.col("version").alias("v"), F.col("licence").alias("own"), "score").distinct()
    return (
        files.join(own, F.col("path").eqNullSafe(F.col("p")) & (F.col("version") == F.col("v")), "left")
        .join(nearest, "directory", "left")
        .select(
            "path",
            F.when(F.col("v").isNull(), F.col("near.licence")).otherwise(F.col("own")).alias("licence"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
            F.when(F.col("v").isNull() & F.col("near.licence").isNotNull(), F.col("near.above")).alias("inherited_from"),
        )
    )
