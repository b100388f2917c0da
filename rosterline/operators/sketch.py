"""Approximate near-duplicate names across teams with MinHash signatures.

Each golden name's trigram set gets ``bands * rows`` MinHash values; names agreeing on
all values of some band fall in the same bucket, which happens with probability
1 - (1 - J^rows)^bands for Jaccard similarity J. Every record links to the lowest id of
each of its buckets when their signatures agree on at least the threshold share of
values, so a popular bucket costs one link per member rather than one per pair. Signatures
are long, so they are looked up once for each link, by a shuffle: Spark takes them for
small enough to broadcast, which they are not. The
groups are the connected components of these links, kept when they span two or more
teams. Exact pairs may be missed (recall is traded for speed); the exact rule is the
prefix-filtered ``operators.similarity`` join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import trigram
from rosterline.operators.graph import connected_components

BANDS, ROWS = 10, 5


def minhash(tg, n: int) -> F.Column:
    """``n`` MinHash values of a trigram set, one seeded 64-bit hash each."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda s: F.array_min(F.transform(tg, lambda g: F.xxhash64(s, g))))


def approx_name_neighbors(golden: DataFrame, bands: int = BANDS, rows: int = ROWS,
                          threshold: float = 0.8) -> DataFrame:
    """Golden records in cross-team near-duplicate name groups: agent_id, full_name,
    source_team_id, group_id (lowest agent_id of the group), group_size, group_teams."""
    n = bands * rows
    sig = (golden.select("agent_id", "full_name", F.lower("source_team_id").alias("source_team_id"),
                         trigram.trigrams(F.col("full_name")).alias("tg"))
           .filter(F.size("tg") > 0).withColumn("sig", minhash(F.col("tg"), n)).drop("tg").checkpoint())
    buckets = sig.select("agent_id", "sig", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("b")) \
        .select("agent_id", F.concat_ws(":", F.col("b").cast("string"),
                                               F.xxhash64(F.slice("sig", F.col("b") * rows + 1, rows)).cast("string"))
                .alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("agent_id").alias("head"))
    head_sig = sig.select(F.col("agent_id").alias("head"), F.col("sig").alias("head_sig"))
    agree = F.size(F.filter(F.arrays_zip("sig", "head_sig"), lambda z: z["sig"] == z["head_sig"]))
    links = (buckets.join(heads.hint("merge"), "bucket").filter(F.col("agent_id") != F.col("head"))
             .select("agent_id", "head").distinct()
             .join(sig.select("agent_id", "sig").hint("merge"), "agent_id").join(head_sig.hint("merge"), "head").filter(agree >= F.lit(threshold * n))
             .select("agent_id", "head").distinct())
    edges = links.select(F.col("agent_id").alias("node"), F.col("head").alias("item")) \
        .unionByName(links.select(F.col("head").alias("node"), F.col("head").alias("item")))
    nodes = edges.select("node").distinct()
    comp = connected_components(nodes, edges)
    members = comp.join(sig.select(F.col("agent_id").alias("node"), "full_name", "source_team_id").hint("merge"), "node")
    groups = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"),
                                              F.countDistinct("source_team_id").alias("group_teams"))
    return (members.join(groups.hint("merge"), "component").filter(F.col("group_teams") >= 2)
            .select(F.col("node").alias("agent_id"), "full_name", "source_team_id",
                    F.col("component").alias("group_id"), "group_size", "group_teams"))
