"""Find licence notices in documents with a trained paragraph classifier.

Whatever shares enough words with a notice holds one of its cue words.  So the
words around each cue, as many as the notice has and some more, are compared
with the notice, wherever its lines are wrapped.  Passages that share enough are
scored by a softmax regression on hashed n-grams of words, which tells similar
licences apart.  Notices of other licences are a class of their own, reported as
unknown, and so is text that gives no notice.  How likely a family must be is
set on notices in new surroundings and on those of licences kept from training.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import saved

BUCKETS = 1 << 13
LONGEST = 3

#: Notices as projects commonly write them, by SPDX-like family name.
NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "MPL": [
        "Released under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
UNKNOWN = "unknown"
NONE = "none"
#: Notices of licences without a family here.
NOTICES[UNKNOWN] = [
    "Released under the ISC License.",
    "Released under the zlib License.",
    "Licensed under the Artistic License 2.0.",
    "Licensed under the Academic Free License, version 3.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "This is free and unencumbered software released into the public domain.",
]
#: More of them, kept from training to set the threshold.
HELD_OUT = [
    "Released under the PostgreSQL License.",
    "Released under the Zope Public License.",
    "Released under the Vim License.",
    "Licensed under the Open Software License, version 3.0.",
    "Licensed under the Microsoft Public License.",
]
#: What parts paragraphs: lines without anything but white space and comment marks.
BLANK = r"""\n[\s#*/;%!<>"'-]*\n"""
#: Words of the notices that most English texts hold: the last to be chosen as cues.
EVERYDAY = set("a all and any are as by can for free has in is it may not of or person published that the this to under with work you".split())
#: Sentences about licences and rights that grant none, as counterexamples.
NO_NOTICES = [
    "All rights reserved.",
    "The driving licence is valid for ten years.",
    "The company sells a software license for every seat.",
    "Copyright belongs to the authors of the report.",
    "He was the general of a free and public foundation.",
    "Version 3 of the program is under work.",
    "The museum is open to the public free of charge.",
    "A license agreement was signed by both parties.",
    "She studied at MIT before she released her first album.",
]


@dataclass
class LicenceModel:
    """Families, their weights per bucket, and the probability from which a family counts."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float = 0.5


def word_list(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def runs(words: list[str], size: int = 4) -> set[tuple[str, ...]]:
    """All runs of ``size`` words."""
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def buckets_of(words: list[str]) -> list[int]:
    """Buckets of all n-grams; ``n_grams`` hashes the same way in Spark."""
    grams = {" ".join(words[i : i + n]) for n in range(1, LONGEST + 1) for i in range(len(words) - n + 1)}
    return sorted({xxhash.xxh64_intdigest(g.encode(), seed=42) % BUCKETS for g in grams})


def train_licences(prose: list[str], seed: int = 5, copies: int = 30, steps: int = 300) -> LicenceModel:
    """Fit to the notices, cut and mixed with prose at random, against ``prose`` and the counterexamples.

    Texts of ``prose`` that quote a notice are left out: they may be notices themselves.
    """
    draw = random.Random(seed)
    quoted = {run for notices in NOTICES.values() for n in notices for run in runs(word_list(n))}
    prose = [text for text in prose if quoted.isdisjoint(runs(word_list(text)))]
    plain = [word_list(text)[:40] for text in [*prose, *NO_NOTICES * 10]]
    families = sorted(NOTICES) + [NONE]
    rows, labels = [], []
    for k, family in enumerate(families[:-1]):
        for notice in NOTICES[family] * copies:
            rows.append(buckets_of(varied(notice, plain, draw)))
            labels.append(k)
    rows += [buckets_of(words) for words in plain]
    labels += [len(families) - 1] * len(plain)
    lengths = np.array([max(len(r), 1) for r in rows])
    x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, row] = 1 / np.sqrt(lengths[i])
    used = np.flatnonzero(x.any(axis=0))
    x = x[:, used]
    y = np.eye(len(families), dtype=np.float32)[labels]
    w, bias = np.zeros((len(used), len(families)), np.float32), np.zeros(len(families), np.float32)
    for _ in range(steps):
        z = x @ w + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        slope = (p / p.sum(axis=1, keepdims=True) - y) / len(rows)
        w -= 40 * (x.T @ slope)
        w = np.sign(w) * np.maximum(np.abs(w) - 40 * 2e-5, 0)
        bias -= 4 * slope.sum(axis=0)
    weights = np.zeros((BUCKETS, len(families)), np.float32)
    weights[used] = w
    model = LicenceModel(families, weights, bias)
    # No words are left out here: without its name, a notice belongs to no family.
    unseen = [(n, family) for family, notices in NOTICES.items() for n in notices if family != UNKNOWN]
    unseen += [(n, UNKNOWN) for n in HELD_OUT * (len(unseen) // len(HELD_OUT))]
    model.least = least_probability(model, [(varied(n, plain, draw, 0), family) for n, family in unseen * 10])
    return model


def varied(notice: str, plain: list[list[str]], draw: random.Random, dropped: float = 0.05) -> list[str]:
    """Words of a notice, a share of them left out, next to a few words of prose."""
    words = [w for w in word_list(notice) if draw.random() >= dropped]
    around = draw.choice(plain)[: draw.randrange(8)]
    return around + words if draw.random() < 0.5 else words + around


def least_probability(model: LicenceModel, examples: list[tuple[list[str], str]], precision: float = 0.99) -> float:
    """The lowest probability, one half at least, from which ``precision`` of the named families are right."""
    named = []
    for words, family in examples:
        row = buckets_of(words)
        z = model.weights[row].sum(axis=0) / np.sqrt(max(len(row), 1)) + model.bias
        p = np.exp(z - z.max())
        best = model.families[int(p.argmax())]
        if best not in (UNKNOWN, NONE):
            named.append((float(p.max() / p.sum()), best == family))
    named.sort(reverse=True)
    right = np.cumsum([r for _, r in named]) / np.arange(1, len(named) + 1)
    return max(named[int(np.flatnonzero(right >= precision).max(initial=0))][0], 0.5)


def cue_words(notice: str, share: float) -> set[str]:
    """Words of which every text has one that holds ``share`` of the distinct words of ``notice``.

    Such a text lacks only so many of the notice's words; one more than that are cues.
    """
    words = set(word_list(notice))
    least = next(k for k in range(len(words) + 1) if k / len(words) >= share)
    return set(sorted(words, key=lambda w: (w in EVERYDAY, -len(w), w))[: len(words) - least + 1])


def cue_places(share: float) -> list[tuple[str, str, list[str], int, int]]:
    """Every cue in every notice: cue, licence, distinct words, and how many words to compare before and from the cue.

    A quarter of the notice's length is added on both sides for words put in between.
    """
    places = []
    for licence, notices in NOTICES.items():
        for notice in notices:
            words, cues = word_list(notice), cue_words(notice, share)
            more = len(words) // 4
            places += [
                (w, licence, sorted(set(words)), i + more, len(words) - i + more) for i, w in enumerate(words) if w in cues
            ]
    return places


def clean_words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "), " "), lambda w: w != "")


def n_grams(words: Column) -> Column:
    """Distinct buckets of the 1- to 3-grams of an array of words."""
    places = F.sequence(F.lit(1), F.size(words))

    def grams(n: int) -> Column:
        starts = F.filter(places, lambda i: i <= F.size(words) - (n - 1))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    every = F.concat(*[grams(n) for n in range(1, LONGEST + 1)])
    return F.array_distinct(F.transform(every, lambda g: F.xxhash64(g).bitwiseAND(BUCKETS - 1).cast("int")))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table whose size the model bounds, sent to every executor."""
    return F.broadcast(saved(spark.createDataFrame(rows, schema)))


def family_scores(lines: DataFrame, model: LicenceModel) -> DataFrame:
    """The likeliest family of each distinct ``line``, with its probability."""
    used = np.flatnonzero(np.abs(model.weights).max(axis=1))
    names = [f"w{k}" for k in range(len(model.families))]
    rows = [(int(b), *map(float, model.weights[b])) for b in used]
    weights = small_table(lines.sparkSession, rows, "bucket int, " + ", ".join(f"{n} double" for n in names))
    grams = lines.select("line", clean_words(F.col("line")).alias("words")).select("line", n_grams(F.col("words")).alias("grams"))
    found = saved(grams).select("line", F.size("grams").alias("n"), F.explode("grams").alias("bucket")).join(weights, "bucket")
    sums = found.groupBy("line", "n").agg(*[F.sum(n).alias(n) for n in names])
    scores = [
        F.struct((F.col(n) / F.sqrt("n") + float(b)).alias("score"), F.lit(family).alias("licence"))
        for n, b, family in zip(names, model.bias, model.families, strict=True)
    ]
    ranked = sums.select("line", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - F.col("best.score")))
    return ranked.select("line", "best.licence", (1 / total).alias("probability"))


def near_cues(words: Column, cues: list[str], before: int, after: int) -> Column:
    """Each cue in an array of words, with up to ``before`` words ahead of it and ``after`` from it on."""
    places = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.element_at(words, i).isin(cues))

    def near(i: Column) -> Column:
        first = F.greatest(i - before, F.lit(1))
        return F.struct(
            F.element_at(words, i).alias("cue"), F.slice(words, first, i - first).alias("head"), F.slice(words, i, after).alias("tail")
        )

    return F.transform(places, near)


def likely_notices(paragraphs: DataFrame, share: float) -> DataFrame:
    """Passages around cues that hold at least ``share`` of the distinct words of a notice, as ``line``."""
    places = cue_places(share)
    notices = small_table(paragraphs.sparkSession, places, "cue string, licence string, notice array<string>, before int, after int")
    cues, most = sorted({p[0] for p in places}), [max(p[k] for p in places) for k in (3, 4)]
    near = paragraphs.select("doc_id", "paragraph", F.inline(near_cues(F.col("words"), cues, *most)))
    head = F.slice("head", F.greatest(F.size("head") - F.col("before") + 1, F.lit(1)), F.col("before"))
    compared = near.join(notices, "cue").withColumn("passage", F.concat(head, F.slice("tail", F.lit(1), F.col("after"))))
    shared = F.size(F.array_intersect("passage", "notice")) / F.size("notice")
    return compared.select(
        "doc_id", "paragraph", "licence", F.array_join("passage", " ").alias("line"), shared.alias("shared")
    ).where(F.col("shared") >= share)


def licence_notices(docs: DataFrame, model: LicenceModel, share: float = 0.7) -> DataFrame:
    """One row per paragraph and licence that it gives notice of: doc_id, paragraph, licence, probability, shared.

    Paragraphs are parted by blank lines; comment marks don't count as text.  A
    passage counts if it holds ``share`` of the words of a notice and the notice's
    family is as likely as the model demands.  If no family is, but the passage
    reads like the notice of another licence, its licence is "unknown".  Null and
    empty texts have no paragraphs.
    Each distinct passage is scored once, however many documents hold it.
    """
    cues = sorted({p[0] for p in cue_places(share)})
    cue = r"(?i)(?<![a-z0-9])(?:" + "|".join(cues) + r")(?![a-z0-9])"
    parts = docs.where(F.col("text").rlike(cue)).select("doc_id", F.posexplode(F.split("text", BLANK)).alias("paragraph", "part"))
    paragraphs = saved(parts.where(F.col("part").rlike(cue)).select("doc_id", "paragraph", clean_words(F.col("part")).alias("words")))
    likely = saved(likely_notices(paragraphs, share))
    scored = family_scores(likely.select("line").distinct(), model)
    sure = F.when(F.col("probability") >= model.least, F.col("licence")).otherwise(UNKNOWN)
    named = saved(scored.where(F.col("licence") != NONE).withColumn("licence", sure))
    found = likely.join(named, ["line", "licence"]).groupBy("doc_id", "paragraph", "licence")
    return found.agg(F.max("probability").alias("probability"), F.max("shared").alias("shared"))


def sample_prose(docs: DataFrame, sample: int = 400) -> list[str]:
    """First lines of up to ``sample`` documents, to learn what ordinary text looks like."""
    lines = docs.where("text is not null").select("doc_id", F.substring_index("text", "\n", 1).alias("line"))
    return [row.line[:400] for row in lines.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]


def document_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Every document with its licences: doc_id, licences (sorted names), probability of the surest.

    Notices of other licences are listed as "unknown".  Documents without a notice have an empty list and a null probability.  Rows
    that share a doc_id share their licences.
    """
    notices = licence_notices(docs, model)
    found = notices.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("probability").alias("probability")
    )
    listed = docs.select("doc_id").join(found, "doc_id", "left")
    return listed.withColumn("licences", F.coalesce("licences", F.array().cast("array<string>")))
