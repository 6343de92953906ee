"""Licence scan: names of licences, and notices found through their rare words.

Each licence notice is indexed by word and position, very common words left out.
All of its words are looked up in a document, whatever other notices stand there.
A notice that stands in the document has its words at the same distances, so
postings are intersected by relative position: the hits of one notice that agree
on where it would begin are added up, weighted by their rarity over all
documents.  A match must also hold the notice's key phrase word for word.

Everything is DataFrame functions.  Words are runs of letters, digits and
characters beyond ASCII, lower-cased.  A null or empty text has no words and no
labels; repeated rows are scanned each on its own; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# Naming a licence by one of these phrases is enough.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label, key phrase and the words that usually open the licence's notice.
NOTICES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "apache license", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("gpl", "general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
COMMON = set("a an and any are as by can in is it may not of or that the this to under use with you 0 2 4 v".split())
MIN_SCORE = 0.6

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Any phrase or key phrase contains one of these; other texts need no word positions.
WORTH_A_LOOK = rf"license|permission|redistribution|creative|cc{SEPARATOR}+by"


def _vocabulary() -> list[str]:
    phrases = [*PHRASES, *(key for _, key, _ in NOTICES)]
    rare = {w for _, _, notice in NOTICES for w in notice.split()} - COMMON
    return sorted(rare | {w for p in phrases for w in p.split()})


def _starts(hits: Column, phrase: str) -> Column:
    """Word positions at which the phrase stands: where its words' positions, each moved back by its place, agree."""

    def moved(word: str, back: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["pos"] - back)

    first, *rest = phrase.split()
    places = moved(first, 0)
    for i, word in enumerate(rest, 1):
        places = F.array_intersect(places, moved(word, i))
    return places


def word_hits(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_words, held, hits``: the notices' words that each document holds, and
    where it has words of a licence (null: no phrase can stand there)."""
    lower = F.lower(F.coalesce("text", F.lit("")))
    placed = F.transform("found", lambda w, i: F.struct(w.alias("word"), i.alias("pos")))
    vocabulary = F.array(*[F.lit(w) for w in _vocabulary()])
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", lower.alias("lower"))
        .select("row", "doc_id", "lower", F.regexp_extract_all("lower", F.lit(WORD), F.lit(0)).alias("found"))
        .select(
            "row",
            "doc_id",
            F.size("found").cast("long").alias("n_words"),
            F.array_intersect("found", vocabulary).alias("held"),
            F.when(F.col("lower").rlike(WORTH_A_LOOK), F.filter(placed, lambda h: h["word"].isin(_vocabulary()))).alias("hits"),
        )
    )


def notice_scores(hits: DataFrame) -> DataFrame:
    """``row, label, score``: the share of a notice's rarity that a document holds in place."""
    spark = hits.sparkSession
    postings = F.broadcast(  # a few words for each of a fixed list of notices
        spark.createDataFrame(
            [
                (label, key, word, pos)
                for label, key, notice in NOTICES
                for pos, word in enumerate(notice.split())
                if word not in COMMON
            ],
            "label string, phrase string, word string, at int",
        )
    )
    words = hits.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    seen = hits.select(F.explode("held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = hits.agg(F.count(F.lit(1))).scalar()
    rarity = F.broadcast(seen.select("word", F.log((total + 1) / F.col("n")).alias("idf")))  # the notices' words at most
    aligned = (
        words.join(postings, "word")
        .join(rarity, "word")
        .groupBy("row", "label", (F.col("pos") - F.col("at")).alias("begin"))
        .agg(F.sum("idf").alias("held"))
    )
    weights = postings.join(rarity, "word", "left").select("label", F.coalesce("idf", F.log(total + 1)).alias("idf"))
    possible = weights.groupBy("label").agg(F.sum("idf").alias("whole"))
    return (
        aligned.groupBy("row", "label")
        .agg(F.max("held").alias("held"))
        .join(F.broadcast(possible), "label")
        .select("row", "label", F.least(F.lit(1.0), F.col("held") / F.col("whole")).alias("score"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: word count, places of the naming phrases, labels and a score.

    The score is 1 where a phrase names a licence, else the best verified notice's, else 0.
    """
    hits = materialize(word_hits(docs))
    named = {phrase: _starts(F.col("hits"), phrase) for phrase in PHRASES}
    places = F.when(F.size("hits") > 0, F.concat(*named.values()))
    keys = F.array_compact(
        F.array(*[F.when(F.size(_starts(F.col("hits"), key)) > 0, F.lit(label)) for label, key, _ in NOTICES])
    )
    base = F.array_compact(F.array(*[F.when(F.size(at) > 0, F.lit(PHRASES[p])) for p, at in named.items()]))
    noticed = (
        notice_scores(hits)
        .where(F.col("score") >= MIN_SCORE)
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("label", "score"))).alias("notices"))  # one entry a licence
    )
    rows = hits.select(
        "row",
        "doc_id",
        "n_words",
        F.coalesce(places, F.array().cast("array<int>")).alias("places"),
        F.when(F.size("hits") > 0, base).alias("base"),
        F.when(F.size("hits") > 0, keys).alias("keys"),
    ).join(noticed, "row", "left")
    none = F.array().cast("array<string>")
    verified = F.filter(F.coalesce(F.map_keys("notices"), none), lambda label: F.array_contains("keys", label))
    base = F.coalesce("base", none)
    scores = F.transform(verified, lambda label: F.element_at("notices", label))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, verified)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(scores), F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or carries."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
