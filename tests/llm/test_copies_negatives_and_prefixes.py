"""Exact duplicates, hard negatives and conversation prefixes against plain versions, on small rows made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.llm import digests, exact_duplicates, negatives, prefixes
from tests.llm import plain
from tests.llm.test_operators import DOCS, make_texts


@pytest.mark.parametrize("fan", [2, 16])
@pytest.mark.parametrize("keep", ["first", "last"])
def test_of_equal_texts_one_row_stays(spark, monkeypatch, fan, keep):
    monkeypatch.setattr(exact_duplicates, "FAN", fan)  # two nodes to a round take three rounds
    texts = [*make_texts().items(), *((i, "COMMON text É") for i in range(200, 900)), (7, "common TEXT É"), (7, "common text é")]
    docs = spark.createDataFrame([(i, t, "en", "x", 1, "r") for i, t in texts], DOCS).repartition(5)
    found = exact_duplicates.exact_duplicates(docs, keep=keep).withColumn("digest", F.lower(F.hex("digest"))).collect()
    want = plain.copies(texts, min if keep == "first" else max)
    assert sorted((r["id"], r["keep_id"], r["group_size"], r["digest"]) for r in found) == want
    kept = [(r["id"], r["digest"]) for r in found if r["kept"]]
    assert sorted(kept) == sorted({(keep_id, digest) for _, keep_id, _, digest in want})
    left = exact_duplicates.drop_exact_duplicates(docs, keep=keep)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, _ in kept)


def test_copies_with_repeated_and_null_ids(spark):
    rows = [(None, "a"), (None, "A"), (3, "a"), (3, "a"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep, a, empty in (("first", None, 4), ("last", 3, 5)):
        found = exact_duplicates.exact_duplicates(docs, keep=keep).collect()
        assert {(r["id"], r["keep_id"], r["group_size"]) for r in found} == {(None, a, 4), (3, a, 4), (4, empty, 2), (5, empty, 2)}
        assert sorted((r["id"] for r in found if r["kept"]), key=str) == sorted([a, empty], key=str)
        assert exact_duplicates.drop_exact_duplicates(docs, keep=keep).count() == 2
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates.exact_duplicates(docs, keep="any")


def test_digests_that_begin_alike_stay_apart():
    digests_ = np.array([[5, 1, 0, 2], [5, 1, 0, 1], [5, 1, 0, 2], [1, 0, 0, 0]], np.uint64)
    found = exact_duplicates.merge_runs(digests_, np.array([9, 8, 7, 6]), np.array([0, 1, 2, 3]), np.array([1, 2, 3, 4]))
    assert [x.tolist() for x in found] == [[[1, 0, 0, 0], [5, 1, 0, 1], [5, 1, 0, 2]], [6, 8, 7], [3, 1, 2], [4, 2, 4]]


@pytest.mark.parametrize("shares", [(50, 95), (90, 100), (0, 30)])
def test_hard_negatives_of_overlapping_windows(spark, monkeypatch, shares):
    monkeypatch.setattr(negatives, "VECTORS_PER_BLOCK", 70)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 9)
    rng = random.Random(4)
    vectors = {i: ([rng.randint(-3, 9) for _ in range(6)], i % 3) for i in range(240)}  # small numbers, so many ties
    vectors |= {i: (vectors[8][0], i % 3) for i in range(240, 260)} | {300: ([0] * 6, 0), 310: ([-4] * 6, 1), 320: ([1 << 40] * 6, 7)}
    table = spark.createDataFrame([(i, v, str(label)) for i, (v, label) in vectors.items()] + [(400, None, "0"), (410, [1], None)],
                                  "id long, vector array<long>, label string")
    got = negatives.hard_negatives(table, F.col("id") % 10 == 0, low=shares[0], high=shares[1])
    want = plain.hard_negatives(vectors, [i for i in vectors if i % 10 == 0], low=shares[0], high=shares[1])
    assert sorted(map(tuple, got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == want
    assert len(want) > 100
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_blocks_of_anchors_and_vectors_meet_by_a_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(negatives, "settle", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df.checkpoint())
    vectors = spark.range(60).select("id", (F.col("id") % 2).alias("label"), F.array("id", F.lit(1)).alias("vector"))
    negatives.hard_negatives(vectors, F.lit(True))
    assert "SortMergeJoin" in plans[-1] and "BroadcastHashJoin" not in plans[-1]


def made_up_conversations() -> dict:
    # Invented chat turns.
    rng = random.Random(8)
    pool = [(role, text) for role in ("user", "assistant", "") for text in ("hi", "hello there", "é", "")]
    convs = {i: tuple(rng.choices(pool[:4] if i % 2 else pool, k=rng.randint(0, 6))) for i in range(150)}
    long = tuple(rng.choices(pool, k=60))
    convs |= {i: long for i in range(200, 240)} | {240: long[:40], 241: long + (pool[0],), 242: long[:50] + tuple(pool)}
    return convs


@pytest.mark.parametrize("shard_turns", [1, 12, 1 << 15])
def test_prefix_tree_whatever_the_size_of_its_shards(spark, shard_turns):
    convs = made_up_conversations()
    rows = [(c, 2 * at, role or None, text, "x") for c, turns in convs.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    tree = prefixes.prefix_tree(turns, ids, shard_turns=shard_turns)
    ends = {}
    for conv, key in tree.ends.collect():
        ends.setdefault(key, []).append(conv)
    got = [(*r[:7], tuple(sorted(ends.get(r[7], ())))) for r in tree.nodes.collect()]
    assert sorted(got, key=str) == sorted(plain.prefix_nodes(convs), key=str)


def test_prefix_tree_of_odd_rows(spark):
    turns = spark.createDataFrame([(None, 1, "a", "x"), (None, None, "b", None), (1, 0, "b", ""), (1, 0, "a", "x"), (2, 0, "b", "")],
                                  "conv_id long, turn int, role string, text string")
    nodes = prefixes.prefix_tree(turns).nodes.select("conv_id", "depth", "n_convs").collect()
    # The null turn comes first; turns with one number follow each other by role.
    assert sorted(map(tuple, nodes), key=str) == sorted([(None, 0, 3), (None, 1, 2), (None, 2, 1), (1, 1, 1), (1, 2, 1)], key=str)
    assert prefixes.prefix_tree(turns.limit(0)).nodes.count() == 0


def test_joined_digests_of_large_groups(spark):
    groups = {1: range(30000), 2: [5], -3: [9, -10, 100]}
    items = spark.createDataFrame([(g, i) for g, ids in groups.items() for i in ids], "group long, item long").repartition(3)
    want = {g: plain.sha(",".join(map(str, sorted(ids)))) for g, ids in groups.items()}
    assert dict(map(tuple, digests.joined_sha256(items).collect())) == want
    assert re.fullmatch("[0-9a-f]{64}", want[2]) and digests.joined_sha256(items.limit(0)).count() == 0
