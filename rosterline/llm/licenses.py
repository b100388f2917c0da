"""Licence notices in texts, by diagonal voting.

Templates are short public notices. Rolling hashes of every two words of a text are joined with
the places of the same two words in the templates. A pair at word p of the text and word q of
a template votes for the diagonal p - q: a verbatim notice puts all its votes on one, and a notice
with words added or lost spreads them over neighbours. Each diagonal is therefore taken together with the
``DRIFT`` next ones, and the span is verified: enough of the template's pairs must stand there in the
template's own order. So a notice may gain or lose ``DRIFT`` words in all, and its words in another order or far
apart don't count.

Names (``MIT License`` and the like) are templates that must be found whole.

Defined cases: a null text is empty and has no findings; a text can carry several labels; rows
that repeat an id stay apart if their texts differ, and get equal findings if they don't.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from rosterline.llm.keys import keyed, plain_id
from rosterline.llm.words import NOT_ALPHANUMERIC, count_words, hash_words, lists

# Names of licences: each place where these words stand is a finding.
NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Sentences of public licence texts and customary notices that tell one licence from the others.
NOTICES = {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "apache-notice": "licensed under the apache license version 2 0",
    "gpl-notice": "licensed under the gnu general public license version 3",
    "gpl-2-or-later": "either version 2 of the license or at your option any later version",
    "gpl-3-or-later": "either version 3 of the license or at your option any later version",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-3-clause": "nor the names of its contributors may be used to endorse or promote products derived from this software",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "mpl-notice": "subject to the terms of the mozilla public license",
}

PAIR = 2
DRIFT = 4           # words a notice may gain or lose in all
COVERAGE = 0.8      # share of a notice's pairs that must be found, in order


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every two words of each text, some texts at a time."""
    for batch in batches:
        for words in hash_words(batch["text"], NOT_ALPHANUMERIC, fold_case=True):
            hashes, _ = words.grams(PAIR)
            rows = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
            pairs = lists(hashes.view(np.int64), np.maximum(words.counts - PAIR + 1, 0), pa.int64())
            yield pa.RecordBatch.from_arrays([rows["id"], rows["tag"], pairs], names=["id", "tag", "pairs"])


@F.arrow_udf(LongType())
def _n_words(texts: pa.Array) -> pa.Array:
    return pa.array(count_words(texts, NOT_ALPHANUMERIC))


@F.udf(IntegerType())
def _in_order(votes):
    """The most votes that rise both in the text and in the template."""
    ends: list[int] = []
    for _, q in sorted((p, -q) for p, q in votes):  # of votes at one word of the text, only one can count
        at = bisect_left(ends, -q)
        ends[at: at + 1] = [-q]
    return len(ends)


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``id``, ``tag`` (see ``keys``), ``label``, ``exact`` (a name), ``first_word``, ``last_word`` and ``coverage``."""
    rows = [(i, 0, text) for i, text in enumerate([*names.values(), *notices.values()])]
    labels = [(i, label, i < len(names)) for i, label in enumerate([*names, *notices])]
    spark = docs.sparkSession
    templates = (spark.createDataFrame(rows, "id long, tag long, text string")
                 .mapInArrow(_pairs, "id long, tag long, pairs array<long>")
                 .join(spark.createDataFrame(labels, "id long, label string, exact boolean"), "id")
                 .select("label", "exact", F.size("pairs").alias("needed"), F.posexplode("pairs").alias("q", "pair")))
    places = (keyed(docs, id_col, text_col).mapInArrow(_pairs, "id long, tag long, pairs array<long>")
              .select("id", "tag", F.posexplode("pairs").alias("p", "pair")))
    votes = places.join(F.broadcast(templates), "pair")  # the templates above, whatever the input
    diagonals = (votes.groupBy("id", "tag", "label", "exact", "needed", (F.col("p") - F.col("q")).alias("diagonal"))
                 .agg(F.collect_set(F.struct("p", "q")).alias("votes")))  # at most one for each pair of the template
    near = Window.partitionBy("id", "tag", "label").orderBy("diagonal").rangeBetween(0, DRIFT)
    spans = (diagonals.withColumn("votes", F.when(F.col("exact"), F.col("votes")).otherwise(F.flatten(F.collect_list("votes").over(near))))
             .filter(F.size("votes") >= F.when(F.col("exact"), F.col("needed")).otherwise(F.ceil(F.col("needed") * COVERAGE)))
             .withColumn("coverage", F.when(F.col("exact"), F.lit(1.0)).otherwise(_in_order("votes") / F.col("needed")))
             .filter(F.col("coverage") >= COVERAGE))
    # The same place is found from each diagonal that leads up to it; the best of them stays.
    order = Window.partitionBy("id", "tag", "label").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(order) > DRIFT)
    best = F.max_by(F.struct(F.array_min("votes.p").alias("first_word"), (F.array_max("votes.p") + PAIR - 1).alias("last_word"), "coverage"),
                    F.struct("coverage", -F.size("votes"), -F.col("diagonal")))
    return (spans.withColumn("place", F.sum(apart.cast("int")).over(order)).groupBy("id", "tag", "label", "exact", "place")
            .agg(best.alias("best")).select("id", "tag", "label", "exact", "best.*"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the number of words, what names were found and where, and all labels."""
    spans = license_spans(docs, id_col, text_col)
    exact = F.col("exact")
    found = spans.groupBy("id", "tag").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    words = keyed(docs, id_col, text_col).select("id", "tag", _n_words("text").alias("n_words"))
    return (words.join(found, ["id", "tag"], "left")
            .select(plain_id("id").alias("id"), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
                    F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
                    F.coalesce(F.array_join("base_labels", ","), F.lit("")).alias("base_labels"),
                    F.coalesce(F.array_join("labels", ","), F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
