"""Licence notices found by an exact set-similarity join with known notices.

The notices are the sentences that name a licence, and the whole texts of common
licences in passages of 24 words, each starting 12 words after the last, so that any
quotation of 35 words or more holds a passage. Passages that another licence has too
don't count. Texts are cut into blocks of 64 words, each starting 32 words after the last,
so every notice of up to 32 words lies whole inside one block. A block matches a
notice when it contains at least nine tenths of the notice's distinct words.

The join looks only where a match is possible. Words are ordered by how many
documents hold them, rarest first, counted over all documents. A matching block
must share one of the first few words of a notice in that order (prefix filter),
hold enough of the notices' words at all (length filter), and have enough of them
left after the shared word (position filter). What passes is compared in full.

Defined results: a null text counts as empty and matches nothing. Equal rows give
one result row. Everything is built from SQL functions; the only broadcast table
has one row for each prefix word of the fixed notices.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from functools import cache, reduce
from importlib.resources import files
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters a to z and characters beyond ASCII; the rest parts them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK, STRIDE, CONTAINED = 64, 32, 0.9
#: Words of a passage of a licence text, at most the stride.
PASSAGE = 24
#: Whole licence texts, in files named by their label.
TEXTS = ("apache", "bsd", "gpl", "mit", "mpl")
#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening or naming sentences of common licence notices, of up to 32 words.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]


def plain_words(text: str) -> list[str]:
    """The words of a short text, as ``words`` finds them."""
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def overlapping(found: list[str]) -> list[set[str]]:
    """The blocks of a text given as words."""
    return [set(found[i : i + BLOCK]) for i in range(0, max(len(found), 1), STRIDE)]


@cache
def license_notices() -> tuple[tuple[str, str], ...]:
    """``NOTICES`` and every passage of the licence texts that matches no text of another licence."""
    texts = {label: plain_words(files("churnlens.llm").joinpath(f"license_texts/{label}.txt").read_text("utf-8")) for label in TEXTS}
    blocks = {label: overlapping(text) for label, text in texts.items()}
    passages = []
    for label, text in texts.items():
        for start in range(0, len(text), PASSAGE // 2):
            passage = text[min(start, len(text) - PASSAGE) :][:PASSAGE]
            needed = CONTAINED * len(set(passage))
            if not any(len(b & set(passage)) >= needed for other, all_of in blocks.items() if other != label for b in all_of):
                passages.append((label, " ".join(passage)))
    return *NOTICES, *passages


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def phrase_places(found: Column, phrase: str) -> Column:
    """Word positions, from 0, where the phrase's words stand one after another."""
    first, *rest = phrase.split()

    def here(word: Column, at: Column) -> Column:
        return F.when(reduce(and_, [F.get(found, at + i + 1) == w for i, w in enumerate(rest)], word == first), at)

    return F.when(
        F.array_contains(found, rest[-1] if rest else first), F.filter(F.transform(found, here), lambda x: x.isNotNull())
    ).otherwise(F.array().cast("array<int>"))


def license_matches(df: DataFrame, keys: list[str], text: str, notices: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One row for each distinct row of ``keys``, with its words counted and its licences named.

    Adds ``n_words``; ``places``, an array of (label, start) for phrases; and
    ``matches``, the distinct (label, containment, block) of notices found, where
    ``block`` is the number of the block's first word. Other ``notices``, as (label, text)
    of up to 32 words, can take the place of ``license_notices()``.
    """
    sets = [(label, set(plain_words(notice))) for label, notice in notices or license_notices()]
    known = sorted(set().union(*(s for _, s in sets)))
    split = df.select(*keys, words(F.col(text)).alias("_words"))

    counted = split.select(F.explode(F.array_distinct(F.filter("_words", lambda w: w.isin(known)))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counted.collect()}  # at most the notices' own words
    ranked = sorted(known, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ranked)}

    entries = []
    for number, (label, found) in enumerate(sets):
        ordered = sorted(found, key=rank.__getitem__)
        needed = math.ceil(CONTAINED * len(ordered) - 1e-9)
        entries += [(w, i, number, label, ordered, needed) for i, w in enumerate(ordered[: len(ordered) - needed + 1])]
    index = df.sparkSession.createDataFrame(
        entries, "_word string, _at int, _notice int, _label string, _set array<string>, _needed int"
    )
    order = F.array(*map(F.lit, ranked))
    prefixes = sorted({e[0] for e in entries})

    places = F.concat(*(
        F.arrays_zip(F.array_repeat(F.lit(label), F.size(at)).alias("label"), at.alias("start")).cast("array<struct<label:string,start:int>>")
        for label, at in ((label, phrase_places(F.col("_words"), p)) for p, label in PHRASES.items())
    ))
    all_starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - 1, F.lit(0)), F.lit(STRIDE))
    starts = F.filter(all_starts, lambda start: F.exists(F.slice("_words", start + 1, BLOCK), lambda w: w.isin(prefixes)))
    blocks = (
        split.select(*keys, F.size("_words").cast("long").alias("n_words"), places.alias("places"), "_words", F.explode_outer(starts).alias("block"))
        .withColumn("_block", F.array_intersect(order, F.slice("_words", F.col("block") + 1, BLOCK)))
        .drop("_words")
    )
    shared = blocks.select("*", F.posexplode_outer("_block").alias("_place", "_word"))
    left = F.least(F.size("_set") - F.col("_at"), F.size("_block") - F.col("_place"))
    possible = (F.size("_block") >= F.col("_needed")) & (F.col("_at") + left >= F.col("_needed"))
    contained = F.size(F.array_intersect("_block", "_set")) / F.size("_set")
    joined = shared.join(F.broadcast(index), "_word", "left").withColumn("_contained", F.when(possible, contained))
    match = F.struct(F.col("_label").alias("label"), F.col("_contained").alias("containment"), F.col("block"))
    return joined.groupBy(*keys, "n_words", "places").agg(
        F.collect_set(F.when(F.col("_contained") >= CONTAINED, match)).alias("matches")
    )
