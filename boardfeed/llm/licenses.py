"""Find the licence of every file: by its own text, else from the nearest directory above.

Lines that speak of licensing, alone and in windows with the lines around them,
are compared with licence notices and titles by the cosine of sparse TF-IDF
vectors, so a notice may be wrapped at any width. An SPDX identifier is taken as
it stands. A licence file speaks for its directory; a file
without a licence line of its own takes the licence of the nearest ancestor
directory that has one. All steps are DataFrame expressions that Spark runs
without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _gnu(name: str, kind: str, version: str, date: str = "") -> list[tuple[str, str]]:
    numbered = f" version {version}" if version else ""
    either = f" either version {version} of the license or at your option any later version" if version else ""
    known = f"{name}-{version if '.' in version else version + '.0'}" if version else name
    return [(known, line) for line in (
        f"gnu {kind} public license{numbered} {date}".strip(),
        f"this work is licensed under the gnu {kind} public license{numbered}",
        f"licensed under the {name.lower()}{numbered}",
        f"you can redistribute it and or modify it under the terms of the gnu {kind} public license{numbered} as published by the free software foundation",
        f"you can redistribute it and or modify it under the terms of the gnu {kind} public license as published by the free software foundation{either}",
    )]


def _creative_commons(kind: str, version: str) -> list[tuple[str, str]]:
    known = "-".join(["CC", *kind.upper().split(), *([version if "." in version else version + ".0"] if version else [])])
    return [(known, f"licensed under cc {kind} {version}".strip()), (known, f"this work is licensed under a cc {kind} {version} international license".replace("  ", " "))]


# Standard notices and titles of common licences, as ``terms`` reads them. A
# family without a version stands for notices that name none.
TEMPLATES = [
    ("Apache-2.0", "licensed under the apache license version 2"),
    ("Apache-2.0", "licensed under the apache license"),
    ("Apache-2.0", "you may not use this file except in compliance with the license"),
    ("Apache-2.0", "licensed under the apache license version 2 the license you may not use this file except in compliance with the license"),
    ("Apache-2.0", "apache license version 2 january 2004"),
    ("Apache-1.1", "licensed under the apache software license version 1.1"),
    ("MIT", "released under the mit license"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "released under the isc license"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    *[(f"BSD-{n}-Clause", f"licensed under the bsd {n} clause license") for n in (2, 3, 4)],
    ("BSD-2-Clause", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    *[(f"MPL-{v if '.' in v else v + '.0'}", f"{start} mozilla public license version {v}") for v in ("1.1", "2") for start in ("this source code form is subject to the terms of the", "licensed under the", "")],
    ("EPL-2.0", "made available under the terms of the eclipse public license version 2"),
    ("EPL-1.0", "made available under the terms of the eclipse public license version 1"),
    ("Unlicense", "this is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "released under cc0 1 universal public domain dedication"),
    *_gnu("GPL", "general", "3", "29 june 2007"), *_gnu("GPL", "general", "2", "june 1991"), *_gnu("GPL", "general", "1", "february 1989"), *_gnu("GPL", "general", ""),
    *_gnu("LGPL", "lesser general", "3", "29 june 2007"), *_gnu("LGPL", "lesser general", "2.1", "february 1999"), *_gnu("LGPL", "library general", "2", "june 1991"), *_gnu("LGPL", "lesser general", ""),
    *_gnu("AGPL", "affero general", "3", "19 november 2007"), *_gnu("AGPL", "affero general", ""),
    *[t for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd") for v in ("4", "3", "2.5", "2", "") for t in _creative_commons(kind, v)],
]
# Words that tell licences of a family apart; a notice must hold those of its template.
MARK = r"^([0-9](\.[0-9]+)?|lesser|library|affero|sa|nc|nd)$"
# Names of licences without their version.
FAMILY = r"^([AL]?GPL|CC-[A-Z-]+)$"
# Every notice has a line with one of these.
TELLING = ("licen", "permission", "redistribut", "creative commons", "public domain", "advertising materials", "cc by", "cc-by", "cc0", "gpl")
SPDX = r"SPDX-License-Identifier:\s*\(?([\w.+-]+(?:\s+(?:OR|AND|WITH)\s+[\w.+-]+)*)"
# Lines in a window, and the longest line that counts as wrapped.
WIDTHS = (1, 2, 3, 4, 6, 8)
WRAPPED = 400
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
LEAST_COSINE = 0.6


# Other ways to write the words of the templates.
SPELLINGS = [
    (r"(gpl|\b)[- ]?v\.?\s*(?=[0-9])", "$1 version "), (r"([0-9])\.0(?!\.?[0-9])", "$1"), (r"creative\s+commons", "cc"), (r"\battribution\b", "by"),
    (r"non-?\s?commercial", "nc"), (r"share-?\s?alike", "sa"), (r"no-?\s?deriv[a-z]*", "nd"),
]


def terms(text: Column) -> Column:
    """Words and version numbers in lower case and in the spelling of the templates."""
    text = F.lower(text)
    for found, usual in SPELLINGS:
        text = F.regexp_replace(text, found, usual)
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def _telling(text: Column) -> Column:
    """Whether a text speaks of licensing; plain search, since it runs over all texts."""
    text = F.lower(text)
    return reduce(Column.__or__, [text.contains(x) for x in TELLING])


def _windows(files: DataFrame) -> DataFrame:
    """path, at, unit and line: each telling line, alone and joined with the lines around it.

    Lines without words don't count. ``unit`` tells windows of a path apart.
    """
    lines, widest = F.col("lines"), max(WIDTHS) + 1

    def around(i: Column) -> Column:
        """The windows that hold line ``i``, as numbers for their first line and width."""
        found = [i * widest + 1]
        for width in WIDTHS[1:]:
            for before in range(width):
                part = F.slice(lines, F.greatest(i - before, F.lit(0)) + 1, F.lit(width))
                wrapped = (i >= before) & (i - before + width <= F.size(lines)) & F.forall(part, lambda x: F.length(x) <= WRAPPED)
                found.append(F.when(wrapped, (i - before) * widest + width))
        return F.array_compact(F.array(*found))

    def window(number: Column) -> Column:
        at = F.floor(number / widest).cast("int")
        return F.struct(at.alias("at"), F.array_join(F.slice(lines, at + 1, number % widest), " ").alias("line"))

    worded = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    rows = files.where(_telling(F.col("text"))).select("path", worded.alias("lines"))
    telling = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: _telling(F.get(lines, i)))
    numbers = F.array_distinct(F.flatten(F.transform(telling, around)))
    windows = rows.select("path", F.explode(F.transform(numbers, window)).alias("window"))
    return windows.select("path", "window.at", F.xxhash64("window.line").alias("unit"), "window.line")


def _vectors(lines: DataFrame, keys: list[str], idf: DataFrame, rarest: Column) -> DataFrame:
    """Unit-length TF-IDF entries (term, weight) of each line."""
    counted = lines.select(*keys, F.explode(terms(F.col("line"))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n"))
    weighed = counted.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", rarest))
    norms = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighed.join(norms, keys).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def line_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """path, licence and cosine: the closest template of each file with a licence notice.

    Of equally close templates the longer one counts, so that a version or a
    further clause is not lost. An SPDX identifier comes before all notices.

    The weights of template terms come from the lines of all files; a term that
    no template holds weighs as much as one that stands in a single line.
    """
    spark = files.sparkSession
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, licence string, line string")
    held = F.array_distinct(terms(F.col("line")))
    named = templates.select("template", "licence", F.size(held).alias("n_terms"), F.size(F.filter(held, lambda x: x.rlike(MARK))).alias("n_marks"))
    vocabulary = sorted({w for _, line in TEMPLATES for w in line.split()})
    lines = files.select("path", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    found = F.array_intersect(F.split(F.lower("line"), r"[^\p{L}\p{N}.]+"), F.array(*map(F.lit, vocabulary)))
    seen = lines.select(F.explode(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))).alias("term"))
    counts = seen.groupBy("term").agg(F.count("*").alias("n"))
    total = lines.agg(F.count("*")).first()[0]
    rarest = F.lit(1.0) + F.log(F.lit(float(total + 1)))
    words = spark.createDataFrame([(w,) for w in vocabulary], "term string")
    idf = words.join(counts, "term", "left").select("term", (rarest - F.log(1 + F.coalesce("n", F.lit(0)))).alias("idf"))

    keys = ["path", "at", "unit"]
    ours = _vectors(_windows(files), keys, idf, rarest)
    theirs = _vectors(templates, ["template"], idf, rarest).withColumnRenamed("weight", "other")
    cosine = F.sum(F.col("weight") * F.col("other")).alias("cosine")
    marks = F.count_if(F.col("term").rlike(MARK)).alias("marks")
    near = ours.join(F.broadcast(theirs), "term").groupBy(*keys, "template").agg(cosine, marks).where(F.col("cosine") >= least)
    near = near.join(F.broadcast(named), "template").where("marks = n_marks")
    # part of a notice that names a version looks like one that names none
    weight = F.when(F.col("licence").rlike(FAMILY), 0.8).otherwise(1.0)
    near = near.select("path", (weight * F.col("cosine") * (1 - 1 / F.col("n_terms"))).alias("rank"), "cosine", "at", "licence")
    stated = F.regexp_extract("text", SPDX, 1)
    stated = files.where(F.col("text").contains("SPDX-License-Identifier:")).select("path", F.lit(2.0).alias("rank"), F.lit(1.0).alias("cosine"), F.lit(0).alias("at"), stated.alias("licence")).where("licence <> ''")
    clauses = F.max(F.when(F.col("licence").startswith("BSD-"), F.col("licence"))).alias("clauses")
    best = near.union(stated).groupBy("path").agg(F.max(F.struct("rank", -F.col("at"), "licence", "cosine")).alias("best"), clauses)
    # each BSD licence holds the text of the shorter ones
    licence = F.when(F.col("best.licence").startswith("BSD-") & (F.col("best.rank") < 2), F.col("clauses")).otherwise(F.col("best.licence"))
    return best.select("path", licence.alias("licence"), F.round("best.cosine", 6).alias("cosine"))


def scan_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Licence of every row of ``files(path, text)``.

    Returns path, licence, cosine (of the file's own licence line, else null)
    and licence_from: the file's path, the directory it inherits from ('' is
    the top), or null where no licence is known. Directories that hold several
    licence files take the closest match. Null texts have no line of their own;
    a null path inherits nothing. Rows that share a path share the result.
    """
    own = line_licences(files.where("path is not null"), least)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    speaking = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.max(F.struct("cosine", "licence")).alias("best"))
    speaking = speaking.select("folder", F.col("best.licence").alias("inherited"))
    parts = F.split(F.col("own_folder"), "/")
    above = F.when(F.col("own_folder") == "", F.array(F.lit(""))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    )
    folders = files.where("path is not null").select(folder.alias("own_folder")).distinct()
    nearest = (
        folders.withColumn("folder", F.explode(above)).join(speaking, "folder")
        .groupBy("own_folder").agg(F.max(F.struct(F.length("folder"), "folder", "inherited")).alias("near"))
    )
    rows = files.select("path", folder.alias("own_folder"))
    return rows.join(own, "path", "left").join(nearest, "own_folder", "left").select(
        "path", F.coalesce("licence", "near.inherited").alias("licence"), "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("near.folder")).alias("licence_from"),
    )
