"""Documents that hold passages of benchmark items, by a prefix-filtered join.

An item is covered by windows of ``window`` consecutive words; a shorter item is one window. A
document holds a window if it holds all of its shingles (runs of up to three words) in their
places, so it must hold the rarest one:

1. find where shingles of any item occur in the documents, and count them;
2. order each window's shingles by that count and look only at places of the rarest, its prefix;
3. drop places where the window would begin before the text or end after it;
4. verify a place by counting the window's shingles there: all must be present.

All of it runs as joins and aggregations inside Spark.

Defined cases: null texts and texts without letters or digits have no words; items that share
an id are one item, and items without an id share the empty one; an item found several
times counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.keys import fold_ascii, id_key, keyed, plain_id, settle

WINDOW = 13
SHINGLE = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Lower-cased words; runs of other characters at either end leave an empty piece to drop."""
    return F.filter(F.split(fold_ascii(F.coalesce(F.col(text), F.lit(""))), NOT_WORD), lambda w: w != "")


def _shingles(df: DataFrame, length: int) -> DataFrame:
    """A row for each run of ``length`` words in ``words``: its place ``at`` and ``hash``."""
    last = F.size("words") - length
    placed = df.filter(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    run = [F.get("words", F.col("at") + i) for i in range(length)]
    return placed.withColumn("hash", F.xxhash64(F.lit(length), *run)).drop("words")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows: ``window`` (a hash of its words), ``words``, and the ``items`` that have it."""
    words = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), _words(text_col).alias("words"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (words.filter(F.size("words") > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select("item", F.slice("words", F.col("at") + 1, window).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .withColumn("window", F.xxhash64("words")))


def contaminated_words(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``tag`` (see ``keys``), ``n_words``, ``n_hit`` words
    inside an occurrence of a window, and the sorted ``items`` that those windows belong to."""
    windows = settle(item_windows(items, item_id_col, item_text_col, window))
    lengths = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    parts = [_shingles(windows.filter(F.least(F.size("words"), F.lit(SHINGLE)) == n)
                       .select("window", F.size("words").alias("n_words"), "words"), n) for n in lengths]
    if not parts:
        parts = [_shingles(windows.select("window", F.size("words").alias("n_words"), "words"), SHINGLE)]
    needed = parts[0]
    for part in parts[1:]:
        needed = needed.union(part)

    texts = keyed(docs, id_col, text_col).select("id", "tag", _words("text").alias("words"))
    counted = texts.select("id", "tag", F.size("words").alias("n_words"))
    wanted = needed.select("hash").distinct()
    places = _shingles(texts, lengths[0] if lengths else SHINGLE).join(wanted, "hash")
    for n in lengths[1:]:
        places = places.union(_shingles(texts, n).join(wanted, "hash").select(places.columns))
    places = settle(places.select("id", "tag", "at", "hash").distinct())

    rarity = places.groupBy("hash").agg(F.count("*").alias("n"))
    every = Window.partitionBy("window")
    ordered = (needed.join(rarity, "hash")
               .withColumns({"found": F.count("*").over(every), "order": F.row_number().over(every.orderBy("n", "at"))}))
    # A window with a shingle that no document holds can't occur.
    possible = ordered.filter(F.col("found") == F.greatest(F.col("n_words") - SHINGLE + 1, F.lit(1)))
    prefix = possible.filter("order = 1").select("hash", "window", F.col("at").alias("offset"), "n_words")
    starts = (places.join(prefix, "hash").withColumn("start", F.col("at") - F.col("offset")).filter("start >= 0")
              .select("id", "tag", "window", "start", "n_words"))
    body = possible.select("window", F.col("at").alias("offset"), "hash", "found")
    held = (starts.join(body, "window").withColumn("at", F.col("start") + F.col("offset"))
            .join(places, ["id", "tag", "at", "hash"])
            .groupBy("id", "tag", "window", "start", "n_words", "found").agg(F.count("*").alias("n"))
            .filter("n = found"))

    so_far = Window.partitionBy("id", "tag").orderBy("start", "n_words", "window")
    end = F.col("start") + F.col("n_words")
    reached = F.coalesce(F.max(end).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (held.withColumn("new", F.greatest(end - F.greatest("start", reached), F.lit(0)))
            .groupBy("id", "tag").agg(F.sum("new").alias("n_hit"), F.collect_set("window").alias("found")))
    named = (hits.select("id", "tag", F.explode("found").alias("window")).join(windows.select("window", "items"), "window")
             .groupBy("id", "tag").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    result = hits.drop("found").join(named, ["id", "tag"])
    return (counted.join(result, ["id", "tag"], "left")
            .select(plain_id("id").alias("id"), "tag", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether at least this share of a document's words, and at least one, stands in item passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(least_share).cast("decimal(9,6)")))


def keep_clean(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that aren't contaminated."""
    dirty = contaminated_words(docs, items, id_col, text_col).filter(is_contaminated())
    rows = docs.select(F.struct("*").alias("row"), id_key(id_col).alias("id"), F.xxhash64(text_col).alias("tag"))
    return rows.join(dirty.select(id_key("id").alias("id"), "tag"), ["id", "tag"], "left_anti").select("row.*")
