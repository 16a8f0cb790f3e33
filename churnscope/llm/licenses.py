"""The licence of every file: its own notice, or that of the nearest licence file above it.

A file states a licence by an SPDX identifier, by a line that speaks of a licence
or copyright, by a comment such as its header, or by its whole text. Lines are
compared with usual one-line notices, comments and whole texts with the standard
headers and the full texts of known licences, each as sparse TF-IDF vectors:
words are weighted by how few of the licences use them, and words that none
uses count with the greatest weight. Who holds the copyright since when
doesn't count. A file states the licence that is most similar, if the cosine
reaches ``LEAST_COSINE``; an SPDX identifier goes before all others. A file that
states none inherits the licence of the licence file in the nearest directory
above it.

All of it is built from DataFrame operations. The known notices are a
parameter, and like the headers and texts a table of a few thousand words; paths join on their directories,
each file listing as many as it has levels.

Defined results: a null or empty text states nothing, and a null path inherits
nothing. Equal cosines go to the first licence by name, equally near licence
files to the first by path. Repeated rows give repeated results.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.linking import saved, sized

LEAST_COSINE = 0.6
# Usual one-line notices of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
]
TEXTS = Path(__file__).with_name("license_texts")   # a file for each licence, and its standard header under headers/
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+(?:\)?[ \t]+(?:OR|AND|WITH)[ \t]+\(?[\w.+-]+)*\)?)"
_COMMENT = r'(?sm)/\*.*?\*/|<!--.*?-->|""".*?"""|(?:^[ \t]*+(?:(?:#|//|--|;|%)[^\n]*+)?(?:\n|\z))++'
_HOLDER = r"(?im)^[^\w\n]*(?:copyright\s*)?(?:\(c\)|©|(?:19|20)[0-9]{2})[^\n]*"
_SPEAKS = r"(?i)licen[sc]e|copyright|spdx"
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def _words(column: Column | str) -> Column:
    """Distinct words in lower case; version numbers and hyphenated names stay whole."""
    return F.array_distinct(F.regexp_extract_all(F.lower(column), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0)))


def _fits(passages: DataFrame, templates: DataFrame, name: str) -> DataFrame:
    """passage, license and cosine of the templates (license, notice) that are similar enough to passages (passage, words)."""
    known = templates.select("license", F.explode(_words("notice")).alias("word")).distinct()
    size = F.lit(templates.select("license").distinct().count() + 1.0)
    weights = known.groupBy("word").agg(F.log(size / F.count("*")).alias("idf"))
    known = saved(known.join(weights, "word").withColumn("norm", F.expr("sqrt(sum(idf * idf) OVER (PARTITION BY license))")), name)
    words = passages.select("passage", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    found = (words.join(sized(known), "word").groupBy("passage", "license")
             .agg(F.sum(F.col("idf") * F.col("idf")).alias("dot"), F.first("norm").alias("norm"), F.first("n_words").alias("n_words"), F.count("*").alias("n_known")))
    own_norm = F.sqrt(F.col("dot") + (F.col("n_words") - F.col("n_known")) * F.log(size) * F.log(size))
    return (found.withColumn("cosine", F.round(F.col("dot") / (F.col("norm") * own_norm), 6)).where(F.col("cosine") >= LEAST_COSINE)
            .select("passage", "license", "cosine"))


def stated_licenses(texts: DataFrame, notices: DataFrame) -> DataFrame:
    """key, license and cosine of what fits best, from texts (key, text) and one-line notices (license, notice).

    Equal passages are compared once, however many files hold them.
    """
    speaking = texts.where(F.col("text").rlike(_SPEAKS))
    spdx = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?:-only|-or-later|\+)(?![\w.+-])", "")
    named = speaking.select("key", F.lit(0).alias("rank"), spdx.alias("license"), F.lit(1.0).alias("cosine")).where("license <> ''")

    is_line = F.col("kind") == "line"
    parts = lambda kind, column: speaking.select("key", F.lit(kind).alias("kind"), F.explode(column).alias("part"))
    found = (parts("line", F.split("text", "\n")).union(parts("block", F.concat(F.array("text"), F.regexp_extract_all("text", F.lit(_COMMENT), F.lit(0)))))
             .where(F.col("part").rlike(_SPEAKS)).withColumn("part", F.when(is_line, F.trim("part")).otherwise(F.regexp_replace("part", _HOLDER, "")))
             .select("key", "kind", F.xxhash64("kind", "part").alias("passage"), _words("part").alias("words")))
    found = saved(found, "passages")
    passages = saved(found.groupBy("passage").agg(F.first("kind").alias("kind"), F.first("words").alias("words")), "distinct-passages")
    known = lambda folder: texts.sparkSession.createDataFrame(
        [(path.stem, path.read_text()) for path in sorted(folder.glob("*.txt"))], "license string, notice string").withColumn("notice", F.regexp_replace("notice", _HOLDER, ""))
    fits = (_fits(passages.where(is_line), notices, "known-notices")
            .union(_fits(passages.where(~is_line), known(TEXTS / "headers"), "known-headers"))
            .union(_fits(passages.where(~is_line), known(TEXTS), "known-texts")))
    return (found.select("key", "passage").join(fits, "passage").select("key", F.lit(1).alias("rank"), "license", "cosine").union(named)
            .groupBy("key").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("away"), "license")).alias("best"))
            .selectExpr("key", "best.license", "-best.away AS cosine"))


def file_licenses(files: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """files (doc_id, path, text) with license, cosine and inherited_from, the path of the licence file if it is not the file's own."""
    notices = files.sparkSession.createDataFrame(NOTICES, "license string, notice string") if notices is None else notices
    files = files.select("doc_id", "path", F.xxhash64("text").alias("key"), "text")
    stated = saved(stated_licenses(files.select("key", "text"), notices), "stated")
    own = saved(files.drop("text").join(sized(stated), "key", "left"), "own")
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    above = (own.where(F.col("license").isNotNull() & F.element_at(parts, -1).rlike(_LICENCE_FILE))
             .groupBy(directory.alias("directory")).agg(F.min(F.struct("path", "license", "cosine")).alias("source")))
    # Directories, not files, look for a licence: there are far fewer of them.
    places = own.where("license IS NULL AND path IS NOT NULL").select(directory.alias("place")).distinct()
    levels = F.split("place", "/")
    nearest = saved(places.select("place", F.explode(F.sequence(F.lit(0), F.size(levels))).alias("depth"))
                    .withColumn("directory", F.array_join(F.slice(levels, 1, F.col("depth")), "/")).join(above, "directory")
                    .groupBy("place").agg(F.max_by("source", "depth").alias("source")), "nearest")
    return (own.join(sized(nearest, 200), (directory == F.col("place")) & F.col("license").isNull(), "left")
            .select("doc_id", "path", F.coalesce("license", "source.license").alias("license"), F.coalesce("cosine", "source.cosine").alias("cosine"),
                    F.col("source.path").alias("inherited_from")))
