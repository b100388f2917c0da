"""From raw documents to tokens: the stages that turn a crawl into training data.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables. ``run`` writes what a stage returns to the shared folder and reads it back as the next
one's input, so a lost executor costs one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import bpe, contamination, near_duplicates, queries, quality, repeats
from rosterline.session import run_folder
from rosterline.sources.tables import read_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = queries.quality_model(spark, sf_dir)
    return docs.filter(quality.score("text", model) >= queries.GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates (five-word sequences, similarity 0.8), keep the one with the
    smallest id. Documents without words have no duplicates and stay."""
    return near_duplicates.keep_first(docs, n=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has, and documents of which nothing is left."""
    cut = repeats.remove_repeats(docs, into="repeats")
    whole = F.col("repeats.n_removed") == 0
    left = cut.filter(whole | (F.col("repeats.n_removed") < F.col("repeats.n_words")))
    text = F.when(whole, F.col("text")).otherwise(F.col("repeats.text"))
    return left.withColumns({"text": text, "n_chars": F.when(whole, F.col("n_chars")).otherwise(F.char_length(text))}).drop("repeats")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in passages of the benchmark."""
    return contamination.keep_clean(docs, read_folder(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = bpe.encode("text", bpe.read_ranks(bpe.default_ranks()))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = run_folder(spark, "corpus")
    docs = read_folder(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
