"""Licence scan of a file tree: TF-IDF cosine to licence templates, then inheritance from the nearest directory.

A licence file (LICENSE, COPYING, ...) is compared as a whole. In other files
every comment block, paragraph, sentence and line that speaks of licences or
copyright is a statement of its own, so neither line breaks nor the text around
it hide it; the most similar one counts. Statements and templates become sparse word vectors that meet in a
join on words, so only words that a template has are ever joined. Licences
with almost the same notice (versions, Lesser, a third clause, ShareAlike) are
told apart by the words that only one of them has. An SPDX identifier goes
before all of this. A file without a statement of its own inherits from the
nearest directory above it that holds a licence file; a licence file that
resembles no template passes on `unknown`, never the licence further up.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_COSINE = 0.5
UNKNOWN = "unknown"
#: LICENSE, LICENSE-MIT, COPYING.LESSER, license.md and the like, but no program text such as license.py.
LICENSE_FILE = (r"(?i)^((un)?licen[cs]e|copying|notice)([-_][^.]*(\.\d+)?)?"
                r"(\.(txt|md|rst|html?|lesser|lib|mit|bsd|apache|[al]?gpl))?$")
NOTICE_FILE = r"(?i)^notice"  # names authors more often than a licence
SPDX = r"(?i)spdx-license-identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:or|and|with)[ \t]+\(?[\w.+-]+\)?)*)"
KEYWORD = r"(?i)licen[cs]|copyright|spdx|released\s+under|public\s+domain"
SPEAKS_OF_LICENSES = re.compile(KEYWORD)
COMMENT_MARK = re.compile(r"\s*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--|\(\*|dnl\b|rem\b)\s?", re.I)
#: A statement inside a long sentence is looked for in so many words before and after a keyword.
WORDS_BEFORE, WORDS_AFTER = 3, 8

# Licence notices as their publishers word them, one or more per licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software. The Software is provided \"as is\", without warranty of any kind."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. Unless required by applicable law or agreed to in writing, software "
                   "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that redistributions retain the above copyright notice, this list of conditions and the "
                     "following disclaimer. Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that redistributions retain the above copyright notice, this list of conditions and the "
                     "following disclaimer."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work. CC0 1.0 Universal"),
]

# The GNU licences share one notice: name, version, and what the licence is called in it.
GNU_LICENSES = [("GPL-2.0", "2", ""), ("GPL-3.0", "3", ""), ("LGPL-2.1", "2.1", "Lesser "), ("LGPL-3.0", "3", "Lesser "),
                ("AGPL-3.0", "3", "Affero ")]
for _name, _version, _kind in GNU_LICENSES:
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_kind}General Public License, version {_version}."),
        (_name, f"GNU {_kind}General Public License Version {_version}"),
        (_name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{_kind}General Public License as published by the Free Software Foundation, either version {_version} "
                "of the License, or (at your option) any later version.")]

# So do the Creative Commons licences, in every combination of their conditions.
CC_CONDITIONS = {"NC": ("NonCommercial", r"non-?commercial|\bby[- ]nc\b"),
                 "SA": ("ShareAlike", r"share-?alike|\bby[- ](nc[- ])?sa\b"),
                 "ND": ("NoDerivatives", r"no-?deriv|\bby[- ](nc[- ])?nd\b")}
CC_COMBINATIONS = [(), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")]
CC_VERSIONS = ["3.0", "4.0"]

#: What a statement must hold, all of it, to be of a licence, and what rules the licence out.
GNU_VERSIONS = {"2": r"(version|v\.?) ?2(?!\.1)\b", "2.1": r"(version|v\.?) ?2(\.1)?\b", "3": r"(version|v\.?) ?3\b"}
GNU_KINDS = {"": r"general\s+public", "Lesser ": r"(lesser|library)\s+general", "Affero ": r"affero\s+general"}
NEEDS = {name: [GNU_VERSIONS[version], GNU_KINDS[kind]] for name, version, kind in GNU_LICENSES}
NEEDS |= {"BSD-3-Clause": [r"neither\s+the\s+name|endorse\s+or\s+promote"], "Apache-2.0": ["apache"], "MPL-2.0": ["mozilla"]}
RULED_OUT_BY = {name: r"(lesser|library|affero)\s+general" for name in ("GPL-2.0", "GPL-3.0")}
RULED_OUT_BY |= {"BSD-2-Clause": r"neither\s+the\s+name|endorse\s+or\s+promote"}
for _version in CC_VERSIONS:
    for _parts in CC_COMBINATIONS:
        _name, _title = "-".join(["BY", *_parts]), "-".join(["Attribution", *(CC_CONDITIONS[p][0] for p in _parts)])
        TEMPLATES += [(f"CC-{_name}-{_version}", text) for text in (
            f"This work is licensed under the Creative Commons {_title} {_version} International License, CC {_name} {_version}.",
            f"Licensed under CC {_name} {_version}.", f"{_title} {_version} International")]
        NEEDS[f"CC-{_name}-{_version}"] = [re.escape(_version), *(CC_CONDITIONS[p][1] for p in _parts)]
        if len(_parts) < 2:
            RULED_OUT_BY[f"CC-{_name}-{_version}"] = "|".join(
                pattern for part, (_, pattern) in CC_CONDITIONS.items() if part not in _parts)


def find_statements(text: str) -> list[str]:
    """Every part of a text that may be a licence statement, from whole comment blocks down to a few words."""
    blocks, paragraphs, lines, was_comment = [[]], [[]], [], None
    for line in text.splitlines():
        mark = COMMENT_MARK.match(line)
        words = line[mark.end():].strip() if mark else line.strip()
        if not line.strip() or bool(mark) != was_comment:
            blocks.append([])
            paragraphs.append([])
        was_comment = bool(mark)
        if words:
            blocks[-1].append(words)
            paragraphs[-1].append(words)
            lines.append(words)
        else:
            paragraphs.append([])
    speaking = [p for p in map(" ".join, paragraphs) if SPEAKS_OF_LICENSES.search(p)]
    sentences = [s for p in speaking for s in re.split(r"(?<=[.!?;])\s+", p)]
    lines = [line for line in lines if SPEAKS_OF_LICENSES.search(line)]
    near = []
    for sentence in sentences:
        for found in SPEAKS_OF_LICENSES.finditer(sentence):
            # Words are cut from a stretch that holds them, so that a long sentence isn't split once per keyword.
            before = sentence[max(0, found.start() - 100):found.start()].split(" ")
            after = sentence[found.start():found.start() + 300].split(" ")
            near.append(" ".join(before[-WORDS_BEFORE - 1:]) + " ".join(after[:WORDS_AFTER]))
    parts = [*map(" ".join, blocks), *speaking, " ".join(speaking), *sentences, *lines, " ".join(lines), *near]
    return list(dict.fromkeys(p for p in parts if SPEAKS_OF_LICENSES.search(p)))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _ruled_out(text: Column) -> Column:
    """Licences that the text can't be of, as it has words of a near relative."""
    return F.array_compact(F.array(*[F.when(F.lower(text).rlike(p), F.lit(n)) for n, p in RULED_OUT_BY.items()]))


def _lacking(text: Column) -> Column:
    """Licences of which the text lacks a word that tells them apart."""
    return F.array_compact(F.array(*[
        F.when(~reduce(and_, [F.lower(text).rlike(p) for p in patterns]), F.lit(n)) for n, patterns in NEEDS.items()]))


def _weighted(rows: DataFrame, key: list[str], idf: DataFrame, unseen: float) -> DataFrame:
    """(key, word, weight, norm) of the words that templates have; `norm` is over all words of the text."""
    counts = rows.select(*key, F.explode(_words(F.col("statement"))).alias("word")).groupBy(*key, "word").count()
    weighted = counts.join(F.broadcast(idf), "word", "left").withColumn(
        "weight", F.col("count") * F.coalesce("idf", F.lit(unseen)))
    norms = weighted.groupBy(*key).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("word", "weight"))).alias("known"))
    return norms.select(*key, "norm", F.inline("known"))


def match_statements(statements: DataFrame, templates: list[tuple[str, str]], min_cosine: float = MIN_COSINE) -> DataFrame:
    """(statement_key, license, cosine) of each statement's most similar template, if similar enough; ties by name.

    `statements` has statement_key, statement and `ruled_out`, the licences that the text around it excludes.
    """
    spark = statements.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)],
                                  "template int, license string, statement string")
    # Templates are a short list held in code or a parameter; their vocabulary is far below any broadcast limit.
    idf = (known.select("template", F.explode(F.array_distinct(_words(F.col("statement")))).alias("word"))
           .groupBy("word").agg((F.log(F.lit(1.0 + len(templates)) / F.count(F.lit(1))) + 0.1).alias("idf")))
    rare = _weighted(known, ["template", "license"], idf, 0.0).withColumnsRenamed({"weight": "w2", "norm": "n2"})
    judged = statements.withColumn("ruled_out", F.array_union("ruled_out", _lacking(F.col("statement"))))
    texts = _weighted(judged, ["statement_key", "ruled_out"], idf, 1.0)
    cosines = (texts.join(F.broadcast(rare), "word").where(~F.array_contains("ruled_out", F.col("license")))
               .groupBy("statement_key", "template", "license")
               .agg((F.sum(F.col("weight") * F.col("w2")) / F.first(F.col("norm") * F.col("n2"))).alias("cosine")))
    return _most_similar(cosines.where(F.col("cosine") >= min_cosine))


def _most_similar(found: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("license", "cosine"), F.struct(-F.round("cosine", 9), "license"))
    return found.groupBy("statement_key").agg(best.alias("best")).select("statement_key", "best.*")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine, origin, origin_path) for every row that has a path.

    `origin` is `file` for a licence file, `header` for a file with its own statement, `inherited` for one that takes
    the licence of the licence file in `origin_path`, and `none`. An SPDX identifier is taken as it is written, with
    cosine 1. Of several licence files in one directory the alphabetically first with a known licence counts. One with
    a text that resembles no template is `unknown`, and so is what inherits from it; an empty one counts for nothing, as
    does a NOTICE file without a known licence. In other files a statement that resembles no template counts as none.
    NULL texts are empty. Repeated rows come back as often as they went in.
    """

    @F.pandas_udf("array<string>")
    def statements(texts: pd.Series) -> pd.Series:
        return pd.Series([find_statements(t) if t else [] for t in texts], dtype=object)

    name = F.element_at(F.split(F.col(path_col), "/"), -1)
    is_license, text = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)), F.col(text_col)
    spdx = F.nullif(F.regexp_extract(text, SPDX, 1), F.lit(""))
    # Most files never speak of licences: their texts aren't handed to Python.
    inside = statements(F.when(~is_license & spdx.isNull() & text.rlike(KEYWORD), text))
    # The full text of a licence is far longer than its notice; the two lines of its title name it.
    title = F.array_join(F.slice(F.filter(F.split(text, r"\n"), lambda line: F.trim(line) != ""), 1, 2), " ")
    rows = files.where(F.col(path_col).isNotNull()).select(
        F.col(path_col).alias("path"), is_license.alias("is_license"), spdx.alias("spdx"),
        (is_license & ~name.rlike(NOTICE_FILE) & text.rlike(r"\S")).alias("must_be_known"),
        F.when(spdx.isNotNull(), F.array()).when(is_license & (text != ""), F.array(title, text))
        .otherwise(inside).alias("statements"))
    rows = rows.withColumns({"directory": F.regexp_replace("path", "/?[^/]*$", ""),
                             "statement_key": F.when(F.size("statements") > 0, F.sha2(
                                 F.concat_ws("\n", F.col("is_license").cast("string"), "statements"), 256))})
    # Many files have the same statements: each different set is compared once.
    different = rows.where("statement_key is not null").groupBy("statement_key").agg(
        F.first("statements").alias("all"), F.first("is_license").alias("is_license"))
    # A header is cut into parts, and the word that tells its licence may stand in another part. Full licence texts
    # mention their relatives, so there the title speaks for itself.
    different = different.withColumn("around", F.when(~F.col("is_license"), _ruled_out(F.array_join("all", " "))))
    each = (different.select("statement_key", "around", F.posexplode("all").alias("n", "statement"))
            .select(F.concat_ws("/", "statement_key", "n").alias("statement_key"), "statement",
                    F.coalesce("around", _ruled_out(F.col("statement"))).alias("ruled_out")))
    matched = _most_similar(match_statements(each, templates, min_cosine)
                            .withColumn("statement_key", F.substring_index("statement_key", "/", 1)))
    # Most files have no statement; their path stands in for the key, matches nothing and spreads them over all tasks.
    spread = F.coalesce("statement_key", F.concat(F.lit("/"), "path"))
    own = rows.drop("statements").withColumn("statement_key", spread).join(matched, "statement_key", "left").withColumns({
        "license": F.coalesce("spdx", "license", F.when(F.col("must_be_known"), F.lit(UNKNOWN))),
        "cosine": F.when(F.col("spdx").isNotNull(), 1.0).otherwise(F.col("cosine"))})

    first = F.min_by(F.struct("path", "license", "cosine"), F.struct(F.col("license") == UNKNOWN, "path"))
    by_directory = own.where("is_license and license is not null").groupBy("directory").agg(first.alias("source"))
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = (own.select("directory").distinct().select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor"))
             .join(by_directory.withColumnRenamed("directory", "ancestor"), "ancestor")
             .groupBy("directory").agg(F.max_by("source", F.length("ancestor")).alias("source")))
    found, has_own = own.join(above, "directory", "left"), F.col("license").isNotNull()
    return found.select(
        F.col("path").alias(path_col), F.coalesce("license", "source.license").alias("license"),
        F.when(has_own, F.col("cosine")).otherwise(F.col("source.cosine")).alias("cosine"),
        F.when(has_own & F.col("is_license"), "file").when(has_own, "header")
        .when(F.col("source").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(~has_own, F.col("source.path")).alias("origin_path"))
