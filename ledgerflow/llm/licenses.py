"""Licence notices and licence texts in documents, by likeness to known wordings.

A document is one run of normalised words: line breaks, punctuation and case do
not matter, so a notice is found when it is wrapped over several lines, stands
inside a longer paragraph, or is a whole licence text.  Windows of its words are
compared with each template by the Dice coefficient over sets of word bigrams:
twice the shared bigrams over the sum of both counts.

A window can only reach the threshold if it shares a certain number of the
template's bigrams.  Leaving out one fewer than that number, the remaining
bigrams of the template are its seeds: every such window holds at least one.
Documents without a seed are dropped at once.  In the others, each seed tells
where the template would begin, and windows of about the template's size are
compared around that place; for whole licence texts, around the place that most
seeds tell.  All of this happens within a document's own row.

Of windows that overlap, the one with the most evidence is kept: likeness above
the threshold times the bigrams compared, then the alphabetically first licence.
NULL and empty texts have no notice; repeated rows each have theirs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored

LIKENESS = 0.8

#: Common wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def license_texts() -> list[tuple[str, str]]:
    """Whole licence texts, by SPDX identifier."""
    folder = Path(__file__).with_name("license_texts")
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(folder.glob("*.txt"))]


def words(text: Column) -> Column:
    """Lower-case words and numbers, with one spelling of "license"."""
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), "")


def bigrams(tokens: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    following = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.zip_with(F.slice(tokens, 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))


def least_shared(size: int, likeness: float) -> int:
    """Bigrams that a window must share with a template of ``size`` bigrams to reach ``likeness``."""
    return max(1, math.ceil(size * likeness / (2 - likeness) - 1e-9))


def seeds(pairs: list[str], likeness: float) -> dict[str, list[int]]:
    """Bigrams of which every window like the template holds one, with their places in it.

    Bigrams that occur once in the template and are long come first: they are
    rare elsewhere and tell best where the template begins.
    """
    places = defaultdict(list)
    for place, pair in enumerate(pairs):
        places[pair].append(place)
    chosen = sorted(places, key=lambda pair: (len(places[pair]), -len(pair), pair))
    return {pair: places[pair] for pair in chosen[: len(places) - least_shared(len(places), likeness) + 1]}


def admissible_sizes(size: Column, likeness: float) -> Column:
    """Sizes of sets that can have a Dice coefficient of ``likeness`` with a set of ``size``."""
    ratio = F.lit(likeness / (2 - likeness))
    return F.sequence(F.ceil(size * ratio - 1e-9).cast("int"), F.floor(size / ratio + 1e-9).cast("int"))


def windows(length: int, sizes: list[int]) -> list[tuple[int, int]]:
    """(shift, size) of the windows to compare around a template of ``length`` bigrams.

    All admissible ``sizes`` up to 31 bigrams, and every sixteenth of the length for longer templates.
    """
    step = max(1, length // 16)
    sizes = [size for size in sizes if (size - length) % step == 0]
    return [(length - other, size) for other in sizes for size in sizes]


def _known(templates: DataFrame, likeness: float) -> tuple[DataFrame, list[str]]:
    """All templates in one row (seeds by bigram, templates by number), and the list of seeds."""
    spark = templates.sparkSession
    found, shapes = defaultdict(list), []
    ordered = templates.select("license", bigrams(words(F.col("template"))).alias("pairs"))
    for license, pairs, sizes in ordered.withColumn("sizes", admissible_sizes(F.size("pairs"), likeness)).collect():
        if pairs:
            for pair, places in seeds(pairs, likeness).items():
                found[pair] += [(len(shapes), place) for place in places]
            own = sorted(set(pairs))
            shapes.append((license, own, least_shared(len(own), likeness), len(pairs), windows(len(pairs), sizes)))
    schema = (
        "seeds map<string, array<struct<template: int, place: int>>>, shapes array<struct<license: string, "
        "own: array<string>, least: int, length: int, windows: array<struct<shift: int, size: int>>>>"
    )
    known, _ = stored(spark.createDataFrame([(dict(found), shapes)], schema), "templates")
    return known, sorted(found)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _part(pairs: Column, start: Column, size: Column) -> Column:
    """Set of the bigrams from ``start`` (from 0, may lie before the text) on."""
    first = F.greatest(start, F.lit(0))
    return F.array_distinct(F.slice(pairs, first + 1, F.greatest(start + size - first, F.lit(0))))


def _begin(template: Column, length: Column, start: Column) -> Column:
    """A place where a template may begin; places of one ``stretch`` belong to one copy of a long template."""
    stretch = F.when(length < 32, start).otherwise(F.floor(2 * start / length).cast("int"))
    return F.struct(template.alias("template"), stretch.alias("stretch"), start.alias("start"))


def _likely_begins(begins: Column) -> Column:
    """Per template and stretch, the place that most seeds tell."""

    def counted(places: Column) -> Column:
        changes = F.filter(
            F.transform(places, lambda b, i: F.when((i == 0) | (b != F.get(places, i - 1)), i)), lambda i: i.isNotNull()
        )
        return _let(
            changes,
            lambda firsts: F.transform(
                firsts,
                lambda i, k: F.struct(
                    places[i]["template"].alias("template"),
                    places[i]["stretch"].alias("stretch"),
                    (F.coalesce(F.get(firsts, k + 1), F.size(places)) - i).alias("told"),
                    places[i]["start"].alias("start"),
                ),
            ),
        )

    def last_of_stretch(runs: Column) -> Column:
        def is_last(run: Column, k: Column) -> Column:
            following = F.get(runs, k + 1)
            same = (following["template"] == run["template"]) & (following["stretch"] == run["stretch"])
            return ~F.coalesce(same, F.lit(False))

        return F.filter(runs, is_last)

    return _let(F.array_sort(_let(F.array_sort(begins), counted)), last_of_stretch)


def _best_window(pairs: Column, shape: Column, start: Column, likeness: float) -> Column:
    """The window around ``start`` with the most evidence for a template, NULL if none is like it."""

    def scored(window: Column) -> Column:
        first = start + window["shift"]

        def score(own: Column) -> Column:
            compared = F.size(own) + F.size(shape["own"])
            alike = 2 * F.size(F.array_intersect(own, shape["own"])) / compared
            return F.struct(
                ((likeness - alike) * compared).alias("rank"),
                shape["license"].alias("license"),
                F.greatest(first, F.lit(0)).alias("first"),
                F.least(first + window["size"], F.size(pairs)).alias("last"),
                alike.alias("likeness"),
            )

        return _let(_part(pairs, first, window["size"]), score)

    around = _part(pairs, start - shape["length"], 3 * shape["length"])
    enough = F.size(F.array_intersect(around, shape["own"])) >= shape["least"]
    like = F.filter(F.transform(shape["windows"], scored), lambda m: m["likeness"] >= likeness)
    return F.when(enough, F.array_min(like))


def _without_overlaps(matches: Column) -> Column:
    """Best matches first, each kept unless it shares words with one kept before."""

    def add(kept: Column, match: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] <= match["last"]) & (match["first"] <= k["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(match)))

    return F.aggregate(F.array_sort(matches), F.slice(matches, 1, 0), add)


def find_notices(docs: DataFrame, templates: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Places in ``docs`` (doc_id, text) that are like a template (license, template).

    One row per place: doc_id, line (from 0) where it begins, license, likeness,
    and notice, the lines that it stands on.
    """
    known, seed_list = _known(templates, likeness)
    placed = (
        docs.select("doc_id", "text", _let(words(F.col("text")), bigrams).alias("pairs"))
        .withColumn("told", F.array_intersect("pairs", F.split(F.lit("\n".join(seed_list)), "\n")))
        .filter(F.size("told") > 0)
        .crossJoin(F.broadcast(known))
    )
    hits = F.transform("pairs", lambda p, i: F.when(F.array_contains("told", p), i))
    begins = F.transform(
        F.filter(hits, lambda i: i.isNotNull()),
        lambda i: F.transform(
            F.col("seeds")[F.col("pairs")[i]],
            lambda s: _begin(s["template"], F.col("shapes")[s["template"]]["length"], i - s["place"]),
        ),
    )
    matches = F.transform(
        _likely_begins(F.flatten(begins)),
        lambda b: _best_window(F.col("pairs"), F.col("shapes")[b["template"]], b["start"], likeness),
    )
    best = _without_overlaps(F.filter(matches, lambda m: m.isNotNull()))
    # The outer form keeps Spark from adding a filter that would compare all windows once more.
    found = placed.select("doc_id", "text", F.explode_outer(best).alias("m")).filter("m IS NOT NULL")
    lines = F.split("text", "\n")
    ends = F.aggregate(
        F.transform(lines, lambda line: F.size(words(line))),
        F.expr("array(0)"),
        lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
    )
    line_of = lambda word: F.size(F.filter("ends", lambda end: end <= word)) - 1
    return (
        found.select("doc_id", lines.alias("lines"), ends.alias("ends"), "m")
        .select("doc_id", "lines", "m.*", line_of(F.col("m.first")).alias("line"), line_of(F.col("m.last")).alias("to"))
        .select(
            "doc_id", "line", "license", "likeness",
            F.array_join(F.slice("lines", F.col("line") + 1, F.col("to") - F.col("line") + 1), "\n").alias("notice"),
        )
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in all documents: doc_id, line, license, likeness, notice."""
    templates = spark.createDataFrame(TEMPLATES + license_texts(), "license string, template string")
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"), templates)
