"""Licence notices in whole texts, by an exact set-similarity join.

A text is cut into overlapping windows of words, the blocks, one of which holds
any notice whole; every known notice is a template.  Tokens are
ordered by how many documents hold them, rarest first; a block that holds
enough of a template must hold one of the template's first tokens, and where
the two meet first bounds what they can share.  Candidates are then counted in
full, within a stretch of words hardly longer than the template.  Every step is
a built-in Spark operation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from aidledger.sources.tables import stored


NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), NOT_WORDS), lambda word: word != "")


def _template_words(template: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in template.lower()).split()


def _places(words: Column, phrase: str, label: str) -> Column:
    """Where the phrase's words stand in a row, as (word number from 0, label)."""
    first, *rest = phrase.split()

    def here(word: Column, at: Column) -> Column:
        found = word == first
        for step, other in enumerate(rest, 1):
            found = found & F.get(words, at + step).eqNullSafe(F.lit(other))
        return F.when(found, F.struct(at.cast("bigint").alias("at"), F.lit(label).alias("label")))

    every = F.filter(F.transform(words, here), lambda place: place.isNotNull())
    return F.when(F.array_contains(words, first) & F.array_contains(words, rest[-1]), every).otherwise(F.filter(every, lambda _: F.lit(False)))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, containment: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: the licence phrases and notices in its whole ``text``.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the number of places where a
    phrase of ``PHRASES`` stands; ``first_word`` and ``last_word``, the
    smallest and largest of them (null if none); ``base_labels``; ``labels``,
    with those of every template of which a stretch of words, a quarter longer
    at most, holds at least the share ``containment`` of distinct words; and
    ``score``, the largest such share, or 1 where a phrase stands.  Line breaks
    and signs don't matter.  Null texts count as empty.  Only ``doc_id``
    and ``text`` are read; repeated rows give repeated results.
    """
    notice_words = {label: _template_words(text) for label, text in (templates or TEMPLATES).items()}
    token_sets = {label: sorted(set(words)) for label, words in notice_words.items()}
    longest = max(map(len, notice_words.values()))
    vocabulary = sorted({word for words in token_sets.values() for word in words})
    least = min(math.ceil(containment * len(words)) for words in token_sets.values())
    known = lambda words: F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text")).withColumn("words", words_of("text"))
    # Each window overlaps the next by more than the longest notice may take, so that one of them holds a notice whole.
    step = stretch_of(longest)
    starts_at = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step))
    windows = F.transform(starts_at, lambda at: F.struct(known(F.slice("words", at, 2 * step)).alias("tokens"), at.alias("at")))
    full = F.filter(windows, lambda window: F.size(window["tokens"]) >= least)
    blocks = F.transform(full, lambda window: window.withField("words", F.slice("words", window["at"], 2 * step)))
    tokens = known(F.col("words"))
    scanned = rows.withColumn("tokens", tokens).select(
        "doc_id", "row", "tokens",
        F.size("words").cast("bigint").alias("n_words"),
        F.concat(*(_places(F.col("words"), phrase, label) for label, phrase in PHRASES.items())).alias("places"),
        F.when(F.size("tokens") >= least, blocks).alias("blocks"),
    )
    scanned = stored(scanned, "license-scan")
    notices = _matching_notices(scanned, notice_words, containment)

    labels = F.transform("places", lambda place: place["label"])
    joined = lambda array: F.array_join(F.array_sort(F.array_distinct(array)), ",")
    starts = F.transform("places", lambda place: place["at"])
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def stretch_of(length: int) -> int:
    """How many words a notice of ``length`` words may stand in."""
    return math.ceil(1.25 * length)


def _matching_notices(scanned: DataFrame, notice_words: dict[str, list[str]], containment: float) -> DataFrame:
    """Per ``row``, the labels of the templates that one of its ``blocks`` holds, and the largest share."""
    spark = scanned.sparkSession
    token_sets = {label: sorted(set(words)) for label, words in notice_words.items()}
    counts = scanned.select(F.explode("tokens").alias("token")).groupBy("token").count().collect()  # at most the templates' words
    frequency = {row["token"]: row["count"] for row in counts}
    order = sorted({word for words in token_sets.values() for word in words}, key=lambda word: (frequency.get(word, 0), word))
    rank = {word: number for number, word in enumerate(order)}
    prefixes = []
    for label, words in token_sets.items():
        needed = math.ceil(containment * len(words))
        ranks = sorted(rank[word] for word in words)
        stretch = stretch_of(len(notice_words[label]))
        prefixes += [(ranks[at], label, at, ranks, needed, words, stretch) for at in range(len(ranks) - needed + 1)]
    index = spark.createDataFrame(
        prefixes, "token int, label string, template_at int, template array<int>, needed int, notice array<string>, stretch int"
    )

    ranks = F.create_map(*(F.lit(part) for pair in rank.items() for part in pair))
    blocks = scanned.select("row", F.explode("blocks").alias("window")).select(
        "row", "window.words", F.array_sort(F.transform("window.tokens", lambda word: ranks[word])).alias("block")
    )
    met = blocks.select("row", "words", "block", F.posexplode("block").alias("block_at", "token")).join(F.broadcast(index), "token")
    can_reach = F.least(F.size("template") - F.col("template_at"), F.size("block") - F.col("block_at")) + F.least("template_at", "block_at")
    close = F.transform(
        F.sequence(F.lit(1), F.size("words")),
        lambda at: F.size(F.array_intersect(F.slice("words", at, F.col("stretch")), F.col("notice"))),
    )
    return (
        met.where((F.size("block") >= F.col("needed")) & (can_reach >= F.col("needed")))
        .where(F.size(F.array_intersect("block", "template")) >= F.col("needed"))
        .withColumn("shared", F.array_max(close))
        .where("shared >= needed")
        .groupBy("row")
        .agg(F.collect_set("label").alias("notices"), F.max(F.col("shared") / F.size("template")).alias("share"))
    )
