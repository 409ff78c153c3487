"""Find licence notices in whole texts with a positional index of rare licence words.

Everything is built-in Spark SQL. The index holds the words of a few notices with their
positions. For every notice whose key phrase it has, a text looks up the words it shares with the
notice, rarest in the corpus first; those that stand as far apart as in the notice vote for it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.sources.staging import staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, key phrase and wording of usual licence notices.
NOTICES = [
    ("MIT", "mit license", "released under the mit license"),
    ("MIT", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction"),
    ("Apache-2.0", "apache license version 2 0",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("GPL-3.0", "gnu general public license version 3",
     "this work is licensed under the gnu general public license version 3"),
    ("GPL", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
     "free software foundation"),
    ("BSD", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("MPL-2.0", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
#: Words looked up per text and notice.
LOOKED_UP = 8
#: Share of the looked-up words of a notice that must stand as in it, and the least number.
LEAST_SHARE, LEAST_WORDS = 0.5, 2


def words_of(text: Column) -> Column:
    """All words of a text in order, with A-Z in lower case; null is empty."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def spaced(words: Column) -> Column:
    """Words with a space on both sides, so that only whole words are found among others."""
    return F.concat(F.lit(" "), words, F.lit(" "))


def places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after another, counted in words from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    stands = F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
    rarest = F.array_contains(words, parts[0])
    return F.when(rarest & (F.size(words) >= len(parts)), stands).otherwise(F.array().cast("array<int>"))


def notice_index(spark: SparkSession) -> DataFrame:
    """``word, notice, position``: the postings of every word of the notices."""
    return spark.createDataFrame([(word, n, position) for n, (*_, wording) in enumerate(NOTICES)
                                  for position, word in enumerate(wording.split())], "word string, notice int, position int")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every row of ``docs``.

    Returns ``doc_id, n_words, n_base`` (places of the fixed phrases), ``first_word, last_word``
    (their smallest and largest start in words; null without any), ``base_labels``, ``labels``
    (with those of matched notices; both distinct, sorted, comma-joined) and ``score``: half for a
    phrase, half for the best share of looked-up words that stand as in a notice. A null or empty
    text has no words and scores 0. Repeated rows are scanned each by itself; other columns are
    ignored.
    """
    spark = docs.sparkSession
    index = notice_index(spark)
    vocabulary = sorted({word for *_, wording in NOTICES for word in wording.split()})
    vocabulary_array = F.array(*map(F.lit, vocabulary))
    hits = {label: places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    keys = F.filter(F.array(*map(F.lit, sorted({key for _, key, _ in NOTICES}))),
                    lambda key: F.contains(spaced(F.array_join("words", " ")), spaced(key)))
    licence_words = F.array_intersect("words", vocabulary_array)
    has_key_word = F.arrays_overlap("words", F.array(F.lit("license"), F.lit("permission"), F.lit("redistribution")))
    rows = staged(
        docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), words_of(F.col("text")).alias("words"))
        .select("doc_id", "_row", F.size("words").cast("long").alias("n_words"), licence_words.alias("known"),
                *(hit.alias(label) for label, hit in hits.items()),
                F.when(has_key_word, keys).alias("keys"), F.when(has_key_word, F.col("words")).alias("words")))

    frequency = staged(rows.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("documents")))
    rarest_first = F.array_sort(F.collect_list(F.struct("documents", "word")))["word"].alias("wording")
    keyed = spark.createDataFrame([(n, label, key) for n, (label, key, _) in enumerate(NOTICES)], "notice int, label string, key string")
    notices = index.select("notice", "word").distinct().join(frequency, "word").groupBy("notice").agg(rarest_first).join(keyed, "notice")
    looked_up = (rows.where(F.size("keys") > 0).join(F.broadcast(notices), F.array_contains("keys", F.col("key")))
                 .withColumn("rare", F.slice(F.array_intersect("wording", "known"), 1, LOOKED_UP))
                 .select("_row", "notice", "label", "rare", F.posexplode("words").alias("at", "word"))
                 .where(F.array_contains("rare", F.col("word"))))
    votes = (looked_up.join(F.broadcast(index), ["notice", "word"])
             .groupBy("_row", "notice", "label", F.size("rare").alias("wanted"), (F.col("at") - F.col("position")).alias("shift"))
             .agg(F.count_distinct("word").alias("aligned")))
    matched = (votes.withColumn("share", F.col("aligned") / F.col("wanted"))
               .where((F.col("share") >= LEAST_SHARE) & (F.col("aligned") >= LEAST_WORDS))
               .groupBy("_row").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share")))

    every = F.concat(*map(F.col, hits))
    base = F.filter(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in hits)), lambda x: x.isNotNull())
    none = F.array().cast("array<string>")
    return (rows.drop("words", "known", "keys").join(matched, "_row", "left")
            .select("doc_id", "n_words", F.size(every).cast("long").alias("n_base"),
                    F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
                    F.array_join(F.array_sort(base), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.coalesce("notices", none)))), ",").alias("labels"),
                    (F.when(F.size(every) > 0, 0.5).otherwise(0.0) + F.coalesce("share", F.lit(0.0)) / 2).alias("score")))
