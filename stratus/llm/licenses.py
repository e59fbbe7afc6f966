"""Text blocks that repeat a license phrase or most of a license notice.

This is an exact set-similarity join between the known wordings and all blocks
of text, made of DataFrame functions alone.  A block is as many consecutive
words as the wording has, and it matches when it contains a given share of the
wording's distinct words.

* **Order and prefix.**  The words of all wordings are counted over the corpus.
  A block that matches holds at least one of a wording's rarest words (as many
  as it may lack, and one more), so only places of these are looked at.
* **Length.**  A place needs enough words of the wording around it.
* **Position.**  A block is found from the first place of its rarest word, so
  each is found once, and no rarer word may stand in it.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import materialize

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: every ASCII character but digits and letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOTICE_SHARE = 0.8

# Names of licenses, which must stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences of the licenses' own notices, which may be changed a little.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
}


class Wording(NamedTuple):
    """A text to look for: what it stands for, and which share of its words a block must have."""

    words: list[str]
    label: str
    share: float = NOTICE_SHARE
    in_order: bool = False  # the block must equal the wording word for word

    @property
    def least(self) -> int:
        return math.ceil(self.share * len(set(self.words)) - 1e-9)


def known_wordings() -> list[Wording]:
    split = lambda text: [word for word in re.split(NO_WORD, text.lower()) if word]
    return [*[Wording(split(text), label, 1.0, in_order=True) for text, label in PHRASES.items()],
            *[Wording(split(text), label) for text, label in NOTICES.items()]]


def word_places(text: Column | str, vocabulary: list[str]) -> Column:
    """``struct<n_words, hits>``: how many words a text has and where those of the ``vocabulary`` stand (``at`` from 0)."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.filter(F.split(F.translate(text, UPPER, LOWER), NO_WORD), lambda word: word != "")
    listed = lambda word, at: F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word")))
    found = lambda words: F.struct(F.size(words).cast("long").alias("n_words"),
                                   F.filter(F.transform(words, listed), lambda hit: hit.isNotNull()).alias("hits"))
    return F.transform(F.array(words), found)[0]  # binds the words, so that they are split once


def looked_up_by(wordings: list[Wording], uses: dict[str, int]) -> tuple[set[str], Column]:
    """The words by which wordings are looked up, and rows ``(rare, ranked, words, label, least, in_order)`` for them.

    ``ranked`` are a wording's distinct words, the rarest in the corpus first.
    """
    rows, prefixes = [], set()
    for wording in wordings:
        ranked = sorted(set(wording.words), key=lambda word: (uses.get(word, 0), word))
        prefix = ranked[:len(ranked) - wording.least + 1]
        prefixes.update(prefix)
        for rare in prefix:
            rows.append(F.struct(F.lit(rare).alias("rare"), F.array(*map(F.lit, ranked)).alias("ranked"),
                                 F.array(*map(F.lit, wording.words)).alias("words"), F.lit(wording.label).alias("label"),
                                 F.lit(wording.least).alias("least"), F.lit(wording.in_order).alias("in_order")))
    return prefixes, F.array(*rows)


def matching_blocks(places: DataFrame, wordings: list[Wording]) -> DataFrame:
    """Every block that matches one of the ``wordings``: ``row``, ``label``, ``in_order``, ``start`` and ``share``.

    ``places`` has a ``row`` number and the ``hits`` of :func:`word_places`.
    """
    uses = places.select(F.explode("hits.word").alias("word")).groupBy("word").count()
    uses = {row["word"]: row["count"] for row in uses.collect()}  # no more rows than the wordings have words
    prefixes, rows = looked_up_by(wordings, uses)
    look_up = places.sparkSession.range(1).select(F.inline(rows))
    reach = max(len(wording.words) for wording in wordings)

    around = F.slice("hits", F.greatest(F.col("i") - reach + 2, F.lit(1)), 2 * reach - 1)
    rare = places.select("row", "hits", F.posexplode("hits").alias("i", "hit")).filter(F.col("hit.word").isin(prefixes)).select("row", "hit.at", F.col("hit.word").alias("rare"), around.alias("near"))
    size, at = F.size("words"), F.col("at")
    own = F.filter("near", lambda hit: (hit["at"] > at - size) & (hit["at"] < at + size) & F.array_contains("ranked", hit["word"]))
    rare = rare.join(F.broadcast(look_up), "rare").withColumn("near", own).filter(F.size("near") >= F.col("least"))

    def block(first: Column) -> Column:
        inside = F.filter("near", lambda hit: (hit["at"] >= first["at"]) & (hit["at"] < first["at"] + size))
        return F.struct(first["at"].alias("start"), inside.alias("inside"))

    starts = F.filter("near", lambda hit: hit["at"] <= at)
    blocks = rare.select("*", F.inline(F.transform(starts, block)))
    words = F.col("inside.word")
    rank = lambda word: F.array_position("ranked", word)
    no_rarer = ~F.exists("inside", lambda hit: (rank(hit["word"]) < rank(F.col("rare"))) | ((hit["word"] == F.col("rare")) & (hit["at"] < at)))
    alike = F.size(F.array_distinct(words))
    return (blocks.filter(no_rarer & (alike >= F.col("least")) & (~F.col("in_order") | (words == F.col("words"))))
            .select("row", "label", "in_order", F.col("start").cast("long"), (alike / F.size("ranked")).alias("share")))


def scan_licenses(docs: DataFrame, wordings: list[Wording] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licenses that every whole text names or quotes.

    Per document: ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the number of places of the phrases that must stand word for word and the
    smallest and largest start among them (null without any); ``base_labels``
    of these phrases and ``labels`` of all matching blocks (distinct, sorted,
    joined by commas, empty without any); ``score``, the largest share of a
    wording's words in a block, 0 without any.

    A null text counts as empty.  Repeated and null ids give a row each; other
    columns are left out.
    """
    wordings = wordings or known_wordings()
    vocabulary = sorted({word for wording in wordings for word in wording.words})
    places = docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"), word_places(text_column, vocabulary).alias("found"))
    places = materialize(places.select("doc_id", "row", "found.*"), "license-words")
    base = F.col("in_order")
    listed = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = matching_blocks(places, wordings).groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), listed(F.when(base, F.col("label"))).alias("base_labels"),
        listed(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return places.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"))
