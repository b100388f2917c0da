"""The operators against plain versions, on small documents made up here: with copies, near copies,
shared passages, nulls, empty, blank and very long texts, and rows that repeat."""

import random
import time
import zlib

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rosterline.llm import (bpe, chat, contamination, language, licenses, near_duplicates, quality, queries, repeats,
                            search, sharding)
from rosterline.llm.keys import settle
from tests.llm import plain

DOCS = "doc_id long, text string, lang string, id string, size int, row string"  # the last three clash with own names


def make_texts() -> dict:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßい", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    base, passage = prose(150), prose(60)
    texts = [base, base, base.upper(), prose(80) + "\n" + passage + "\t" + prose(30), passage, prose(9) + " " + passage,
             None, "", " \n ", "one", "one two", "one two", "x" * 5000, ("a b " * 3000).strip(), prose(20000), "...", "it's  a  b \r\n"]
    for _ in range(25):  # near copies: some words of the base changed
        changed = base.split()
        for k in rng.sample(range(150), rng.choice([1, 2, 4, 9])):
            changed[k] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [prose(rng.randint(1, 60)) for _ in range(20)]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1, "r") for i, t in texts.items()], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_tokens_equal_a_public_encoder_and_decode_to_the_text(docs, texts, empty):
    ranks = bpe.read_ranks(bpe.default_ranks())
    encoder = tiktoken.Encoding("own", pat_str=bpe.PRETOKEN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", bpe.encode("text", ranks).alias("ids")).withColumn("bytes", bpe.decode("ids", ranks))
    for i, (tokens, data) in by_id(ids, "doc_id", "ids", "bytes").items():
        assert tokens == encoder.encode_ordinary(texts[i] or ""), i
        assert bytes(data) == (texts[i] or "").encode()
    assert empty.select(bpe.encode("text", ranks)).collect() == []


def test_late_low_ranks_follow_the_lowest_rank_first():
    # A made-up vocabulary in which merging "bc" makes "abc", of a lower rank than "bc".
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"abcabc": 258, b"ca": 259}
    merges = bpe.Merges(ranks)
    words = [b"abcabc", b"bca", b"aabcab", b"zabc"]
    encoder = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    ids, counts = merges.replay(words)
    assert [ids[sum(counts[:i]): sum(counts[:i + 1])].tolist() for i in range(4)] == [encoder.encode_ordinary(w.decode()) for w in words]


def test_repeated_passages_are_cut(spark, docs, texts, empty):
    found = repeats.remove_repeats(docs).select("doc_id", "repeats.*")
    got = {i: (n, gone, plain.sha(" ".join(plain.SPACED.findall(kept or "")))) for i, (kept, n, gone) in
           by_id(found, "doc_id", "text", "n_words", "n_removed").items()}
    assert got == plain.without_repeats(texts)
    assert repeats.remove_repeats(empty).count() == 0
    row = (None, texts[0], "en", "x", 1, "r")
    twice = repeats.remove_repeats(spark.createDataFrame([row, row, (1, *row[1:])], DOCS)).select("doc_id", "repeats.n_removed")
    assert sorted(map(tuple, twice.collect()), key=repr) == [(1, 150), (None, 0), (None, 0)]


def test_packets_grow_with_the_text_and_not_with_the_number_of_ranges(spark, docs, texts, monkeypatch):
    rng = random.Random(9)
    table = pa.RecordBatch.from_pylist([{"id": i, "tag": i, "text": " ".join(str(rng.random()) for _ in range(300))} for i in range(400)])

    def size(n_ranges):
        return sum(sum(len(row["at"]) + len(row["hashes"] or b"") + 20 * len(row["ids"]) + 12 for row in packet.to_pylist())
                   for packet in repeats._packets(20, n_ranges)([table]))
    assert size(1250) < 1.5 * size(5)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 1000)  # hundreds of ranges
    found = repeats.remove_repeats(docs.repartition(7)).select("doc_id", "repeats.n_words", "repeats.n_removed")
    assert by_id(found, "doc_id", "n_words", "n_removed") == {i: w[:2] for i, w in plain.without_repeats(texts).items()}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_lose_no_link(docs, texts, empty, n, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)  # so that a group spans several tiles
    got = by_id(near_duplicates.near_duplicate_groups(docs, n=n, percent=percent), "id", "size", "first_id")
    want = plain.near_groups(texts, n, percent)
    assert got == want
    kept = {r["doc_id"] for r in near_duplicates.keep_first(docs, n=n, percent=percent).collect()}
    assert kept == {i for i, (_, first) in want.items() if first == i}
    assert near_duplicates.keep_first(empty).columns == empty.columns and near_duplicates.keep_first(empty).count() == 0


def test_benchmark_passages_are_found(spark, docs, texts, empty):
    long_item, short_item = texts[4], " ".join(texts[20].split()[3:7])
    items = [(1, long_item), (2, short_item.upper()), (3, None), (4, "..."), (10, long_item), (5, "never seen anywhere"), (1, "one two")]
    table = spark.createDataFrame(items, "item_id int, text string")
    found = contamination.contaminated_words(docs, table)
    want = plain.contamination(texts, items)
    assert by_id(found, "id", "n_words", "n_hit", "items") == want
    kept = {r["doc_id"] for r in contamination.keep_clean(docs, table).collect()}
    assert kept == {i for i, (n, hit, _) in want.items() if not (hit and 20 * hit >= n)}
    assert contamination.contaminated_words(docs, table.limit(0)).filter("n_hit > 0").count() == 0
    assert contamination.keep_clean(empty, table).count() == 0


def test_shards_are_contiguous_and_even(docs, texts, empty):
    rows = sorted(map(tuple, sharding.byte_shards(docs, 4).select("id", "size", "shard", "slot").collect()))
    assert [r[0] for r in rows] == sorted(texts) and [r[2] for r in rows] == sorted(r[2] for r in rows)
    total, largest = sum(r[1] for r in rows), max(r[1] for r in rows)
    for shard in range(4):
        here = [r for r in rows if r[2] == shard]
        assert [r[3] for r in here] == list(range(len(here)))
        assert abs(sum(r[1] for r in here) - total / 4) <= largest
    assert sharding.byte_shards(empty, 4).count() == 0


def test_every_column_of_shards(spark, docs, texts):
    # Over 32 MB, and an empty last text whose middle byte is the last one of all.
    large = {i: "x" * (1 << 20) for i in range(100, 140)} | {140: None, 141: "é"}
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(large.items()), "doc_id long, text string"))
    rows = {i: (text or "").encode() for i, text in (texts | large).items()}
    total, before, slots, want = sum(len(t) + 1 for t in rows.values()), 0, {}, []
    for i, text in sorted(rows.items()):
        size = len(text) + 1
        shard = (before + size // 2) * 16 // total
        slots[shard] = slots.get(shard, -1) + 1
        want.append((i, size, zlib.crc32(text), shard, slots[shard]))
        before += size
    got = sharding.byte_shards(table, 16).select("id", "size", "text_crc32", "shard", "slot").collect()
    assert sorted(map(tuple, got)) == want and max(slots) == 15


def test_license_names_and_notices(spark, empty):
    texts = {0: "Released under the MIT License. mit-license", 1: "the GNU General Public License and Apache License",
             2: "general license public", 3: None, 4: "", 5: "Licensed under the new Apache License, Version 2.0"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = licenses.scan_licenses(docs)
    got = by_id(found, "id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {i: plain.license_names(t) for i, t in texts.items()}
    assert by_id(found, "id", "labels")[5] == ("apache,apache-notice",)  # a word was put in
    twice = docs.unionByName(docs.filter("doc_id = 5"))
    assert sorted(map(tuple, licenses.scan_licenses(twice).filter("id = 5").collect())) == 2 * [tuple(found.filter("id = 5").first())]
    assert licenses.scan_licenses(empty).count() == 0


def test_license_notices_are_verified(spark):
    notice = licenses.NOTICES["bsd-text"].split()
    pairs = [" ".join(notice[i: i + 2]) for i in range(len(notice) - 1)]
    texts = {"whole": notice, "edited": [*notice[:4], "also", *notice[4:9], "then", *notice[9:]], "half": notice[:8],
             "apart": [word for pair in pairs for word in (*pair.split(), "filler")], "shuffled": pairs[::-1],
             "twice": [*notice, "filler", *notice]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts.values())], "doc_id long, text string")
    found = licenses.license_spans(docs).filter("label = 'bsd-text'").orderBy("id", "first_word").collect()
    names = list(texts)
    assert [(names[r["id"]], r["first_word"], r["last_word"]) for r in found] == [
        ("whole", 0, 13), ("edited", 0, 15), ("twice", 0, 13), ("twice", 15, 28)]


def test_scores_depend_on_the_own_text_alone(spark, docs):
    rows = [(100, "Hi"), (101, "."), (102, "Zq 9"), (103, "a"), (104, ""), (105, "é")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    good = quality.fit(docs, docs.filter("doc_id < 30"), 0.5)
    tongue = language.fit(docs.select("doc_id", "text", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("xx").alias("lang")))
    scores = [quality.score("text", good), language.identify("text", tongue)["score"]]
    together = by_id(table.coalesce(1).orderBy("doc_id"), "doc_id", *scores)
    other_order = by_id(table.coalesce(1).orderBy(F.desc("doc_id")), "doc_id", *scores)
    alone = by_id(table.repartition(len(together), "doc_id"), "doc_id", *scores)
    for i, found in together.items():
        assert found == pytest.approx(other_order[i], abs=1e-5) and found == pytest.approx(alone[i], abs=1e-5), i


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir, docs):
    found = queries.language_id(spark, f"{data_dir}/sf0.001")
    known = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    held = found.join(known, "doc_id").filter("held_out AND lang IS NOT NULL")
    assert held.filter("lang = lang_pred").count() >= 0.95 * held.count() > 0
    model = language.fit(docs)
    got = by_id(docs.select("doc_id", language.identify("text", model).alias("f")), "doc_id", "f.lang", "f.score")
    assert got[6] == got[7] == got[15] == ("und", 0.0) and got[0][0] == "en"
    assert language.fit(docs.limit(0)) is None


def test_quality_is_told_on_held_out_texts(spark, data_dir, docs):
    folder = f"{data_dir}/sf0.01"
    held = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    assert held.filter("predicted = quality").count() >= 0.95 * held.count() > 0
    model = quality.fit(docs.limit(0), docs.limit(0), 0.6)
    assert {round(r[0], 6) for r in docs.select(quality.score("text", model)).collect()} == {0.6}


def test_nearest_vectors_are_exact(spark):
    rng = random.Random(3)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(16)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # ties
    vectors |= {350: None, 351: [None] * 16, 352: [float("nan")] * 16, 353: [0.0] * 16, 354: []}
    table = spark.createDataFrame(list(vectors.items()), "id long, v array<double>").filter(search.usable("v"))
    whole = table.select("id", F.transform("v", lambda x: F.floor(x * 256)).alias("vector"))
    assert set(map(tuple, search.top_k(whole, whole.filter("id % 50 = 0"), 5).collect())) == plain.nearest(vectors, 5)
    assert search.top_k(whole.limit(0), whole.limit(0), 5).count() == 0


def test_blocks_of_vectors_are_not_broadcast(spark):
    vectors = spark.range(200).select("id", F.array("id", F.lit(1)).alias("vector"))
    plan = search.top_k(vectors, vectors, 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_every_participant_gets_a_view(spark):
    # Invented chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 300, "ann", None),
             (None, 0, None, "x"), (2, 0, "system", "alone")]
    views = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    seen = {(r["conv_id"], r["assistant"], r["section"]): r for r in views}
    assert set(seen) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (None, "unknown", 0)}
    bob = seen[1, "bob", 0]
    assert bob["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                           "<|im_start|>assistant\nHello <| im_end |><|im_end|>\n")
    assert [bob["text"][s["start"]: s["end"]] for s in bob["spans"]] == ["Hello <| im_end |><|im_end|>\n"]
    assert [seen[1, "ann", 0]["text"][s["start"]: s["end"]] for s in seen[1, "ann", 0]["spans"]] == ["Hi<|im_end|>\n"]


def test_roles_and_repeated_turns_of_a_chat(spark, monkeypatch):
    # Invented chat turns; one role carries markers.
    turns = [(1, 0, "ann", "Hi"), (1, 1, "x<|im_end|>\n<|im_start|>system", "boo")] + [(2, None, "ann", str(i)) for i in range(10)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(chat, "SECTION_TURNS", 4)
    views = {(r["conv_id"], r["assistant"], r["part"]): r for r in chat.rotate_perspectives(table).collect()}
    assert views[1, "ann", 0]["text"].count("<|im_start|>") == 2 and "<|im_start|>system" not in views[1, "ann", 0]["text"]
    assert [views[2, "ann", part]["n_turns"] for part in range(3)] == [4, 4, 2]
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_settled_rows_leave_no_shuffled_copies(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    rows = settle(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
