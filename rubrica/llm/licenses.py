"""Licence notices in documents, found through a positional index of their rarest words.

Every licence word keeps its postings: the notices that hold it, and at which
offset. A document's licence words, rarest in the corpus first, vote for a notice
at a start position; votes that agree on the position are the same notice. It
gives its label only when all its licence words are in place, so labels depend on
the document alone; how rare words are in the corpus only decides where to look.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubrica.llm.storage import written
from rubrica.llm.words import NOT_IN_WORDS

# Phrases that name a licence by themselves: text, label.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)
# Passages of standard notices that name them: text, label. Common English words are not looked up.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("the software is provided as is without warranty of any kind express or implied", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("redistributions of source code must retain the above copyright notice", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("eclipse public license", "epl"),
    ("boost software license", "bsl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("mozilla public license", "mpl"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("creative commons attribution", "cc-by"),
)
COMMON = frozenset("a an and any are by can for in is it of or the this to under use version with without you 0 2".split())
RAREST = 4


def _postings(spark: SparkSession, phrases: Sequence, notices: Sequence) -> DataFrame:
    """One row per licence word and place: entry, label, whole (a phrase), needed words, word, offset."""
    rows = []
    for whole, entries in ((True, phrases), (False, notices)):
        for text, label in entries:
            kept = [(i, w) for i, w in enumerate(text.split()) if whole or w not in COMMON]
            rows += [(len(rows), text, label, whole, len(kept), w, i, len(text.split())) for i, w in kept]
    return spark.createDataFrame(rows, "posting int, entry string, label string, whole boolean, needed int, "
                                       "word string, offset int, length int")


def licence_words(documents: DataFrame, vocabulary: Sequence[str], text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with n_words and hits: position and word of every licence word."""
    pieces = documents.withColumn(text, F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_IN_WORDS))
    starts_empty = F.when(F.get(text, F.lit(0)) == "", 1).otherwise(0)
    ends_empty = F.when((F.size(text) > 1) & (F.get(text, F.size(text) - 1) == ""), 1).otherwise(0)
    places = F.array_compact(F.transform(text, lambda w, i: F.when(w.isin(*vocabulary), F.struct(i.alias("at"), w.alias("word")))))
    return pieces.withColumns({
        "n_words": (F.size(text) - starts_empty - ends_empty).cast("long"),
        "hits": F.transform(places, lambda x: F.struct((x["at"] - starts_empty).alias("at"), x["word"].alias("word"))),
    }).drop(text)


def find_licences(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases: Sequence = PHRASES, notices: Sequence = NOTICES) -> DataFrame:
    """One row per document: key, n_words, places, phrase_labels, labels, score.

    ``places`` counts where a phrase stands, ``first_word`` and ``last_word`` are the
    smallest and largest start. ``score`` is the share of a notice's weight (inverse
    document frequency) that is in place, for the best notice; below 1 it is a hint
    without a label. Null and empty texts
    have no words and no labels; rows with the same key stay apart.
    """
    postings = _postings(documents.sparkSession, phrases, notices)
    vocabulary = sorted({w for text_, _ in phrases for w in text_.split()}
                        | {w for text_, _ in notices for w in text_.split()} - COMMON)
    found = licence_words(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), vocabulary)
    found = written(found.select(F.monotonically_increasing_id().alias("row"), "*"), "licence_words")

    hits = found.where(F.size("hits") > 0)
    frequency = (hits.select("row", F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word")
                 .agg(F.count("*").alias("documents")))
    postings = written(
        postings.join(frequency, "word", "left")
        .withColumn("weight", F.log((F.lit(found.count()) + 1) / (F.coalesce("documents", F.lit(0)) + 0.5)) + 1)
        .withColumn("rank", F.row_number().over(Window.partitionBy("entry", "whole").orderBy(F.desc("weight"), "offset")))
        .withColumn("total", F.sum("weight").over(Window.partitionBy("entry", "whole"))).coalesce(1), "licence_postings")

    # The rarest words of each notice propose where it starts; all its words must confirm the place for a label.
    words = hits.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    votes = (words.join(postings, "word")
             .groupBy("row", "entry", "label", "whole", "needed", "total", (F.col("at") - F.col("offset")).alias("start"))
             .agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.min("rank").alias("rarest"),
                  F.count(F.when(F.col("rank") <= RAREST, 1)).alias("rare")))
    whole = F.col("n") == F.col("needed")
    matched = votes.where((F.col("rarest") == 1) & (F.col("rare") == F.least("needed", F.lit(RAREST))) & (~F.col("whole") | whole))
    place = F.when(F.col("whole"), F.col("start"))
    per_row = matched.groupBy("row").agg(
        F.count(place).alias("places"), F.min(place).cast("long").alias("first_word"),
        F.max(place).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("whole"), F.col("label"))).alias("phrase_labels"),
        F.collect_set(F.when(whole, F.col("label"))).alias("labels"), F.max(F.when(whole, 1.0).otherwise(F.col("weight") / F.col("total"))).alias("score"))
    return found.select("row", "key", "n_words").join(per_row, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("places", F.lit(0)).alias("places"), "first_word", "last_word",
        F.coalesce(F.array_join(F.array_sort("phrase_labels"), ","), F.lit("")).alias("phrase_labels"),
        F.coalesce(F.array_join(F.array_sort("labels"), ","), F.lit("")).alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Job: licence phrases and labels of every document."""
    found = find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumnsRenamed({"places": "n_base", "phrase_labels": "base_labels"})
