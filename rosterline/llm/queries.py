"""Each operator applied to the tables of a folder, with its results in a compact, comparable form.

Every function takes a session and a folder of ``<table>.parquet`` tables and works on all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import (bpe, chat, contamination, exact_duplicates, language, licenses, near_duplicates, negatives,
                            prefixes, quality, repeats, search, sharding)
from rosterline.llm.digests import joined_sha256
from rosterline.sources.tables import read_folder

N_SHARDS = 16
GOOD = 0.7


def _hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, picked by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def token_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document, and what they decode to, as digests."""
    ranks = bpe.read_ranks(ranks_path or bpe.default_ranks())
    docs = read_folder(spark, folder, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       _hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                       F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of 20 words from an earlier place."""
    docs = read_folder(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("repeats.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (repeats.remove_repeats(docs)
            .select("doc_id", "repeats.n_words", "repeats.n_removed", _hex(words).alias("kept_sha256")))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in contiguous shards of nearly equal size."""
    return (sharding.byte_shards(read_folder(spark, folder, "documents"), N_SHARDS)
            .select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = read_folder(spark, folder, "documents")
    model = language.fit(docs.filter(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), language.identify("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = licenses.scan_licenses(read_folder(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A model of quality, learned from documents that aren't held out."""
    known = read_folder(spark, folder, "labels").filter(~_held_out() & F.col("quality").isNotNull())
    docs = read_folder(spark, folder, "documents").filter(~_held_out())
    return quality.fit(docs, known.filter("quality = 1"), quality.class_prior(known))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    model = quality_model(spark, folder)
    return (read_folder(spark, folder, "documents")
            .select("doc_id", _held_out().alias("held_out"), quality.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def _whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a usable vector, and its components as whole 256ths."""
    return embeddings.filter(search.usable("embedding")).withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of integers."""
    vectors = _whole_vectors(read_folder(spark, folder, "embeddings")).select(F.col("vec_id").alias("id"), "vector")
    return search.top_k(vectors, vectors.filter("id % 50 = 0"), 5)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    found = contamination.contaminated_words(read_folder(spark, folder, "documents"), read_folder(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _hex(F.array_join("items", ",")).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"))


def near_duplicates_3gram(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    found = near_duplicates.near_duplicate_groups(read_folder(spark, folder, "documents"), n=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
                        F.col("first_id").alias("component_id"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return chat.rotate_perspectives(read_folder(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and the latest of each group, which stays."""
    found = exact_duplicates.exact_duplicates(read_folder(spark, folder, "documents"), keep="last")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector and each of its five best positives."""
    vectors = _whole_vectors(embeddings).select(F.col("vec_id").alias("id"), "label", "vector")
    return negatives.hard_negatives(vectors, F.col("id") % 50 == 0)


def conversation_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, and a digest of those that end with it."""
    tree = prefixes.prefix_tree(turns, conversations)
    ends = tree.ends.select(F.col("end_key").alias("group"), F.col("conv_id").alias("item")).filter("item IS NOT NULL")
    digests = joined_sha256(ends).select(F.col("group").alias("end_key"), "sha256")
    return (tree.nodes.join(digests, "end_key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved_bytes").alias("saved_tokens"), F.coalesce("sha256", _hex(F.lit(""))).alias("ends_sha256")))
