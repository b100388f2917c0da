"""Contiguous shards of nearly equal size in bytes.

Rows are ordered by id and spread over ranges. The driver sees only the total size of each
range; from these totals every row gets the number of bytes before it, and the whole is cut at
equal targets. A row belongs to the shard in which its middle byte falls, so a shard misses its
target by at most the size of one row.

Only ids, sizes and checksums are shuffled. ``write_shards`` moves the texts, once.

Defined cases: a null text counts as an empty one; each row has a size of one byte more than
its text, as for a line end; a null id sorts first; rows that repeat an id lie next to each
other; fewer rows than shards leave shards empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.keys import id_key, plain_id, settle


def byte_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the place in the shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(id_key(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    ranged = settle(sized.withColumn("row", F.monotonically_increasing_id())
                    .repartitionByRange("id", "row").withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("range").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
              .withColumns({"offset": F.coalesce(F.sum("held").over(before), F.lit(0)),
                            "number": F.coalesce(F.sum("n").over(before), F.lit(0)),
                            "total": F.sum("held").over(Window.partitionBy())}))
    inside = Window.partitionBy("range").orderBy("id", "row")
    end = F.col("offset") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    middle = end - F.ceil(F.col("size") / 2)
    placed = settle(ranged.join(F.broadcast(ranges), "range")  # one row for each partition
                    .withColumns({"place": F.col("number") + F.row_number().over(inside) - 1, "middle": middle})
                    .withColumn("shard", F.expr(f"cast(middle * {int(n_shards)} div total as int)")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row for each shard
            .select(plain_id("id").alias("id"), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet folders ``shard=0`` and so on, each in the order of its ids."""
    cuts = (byte_shards(docs, n_shards, id_col, text_col).groupBy("shard")
            .agg(F.min(id_key("id")).alias("from")).orderBy("shard").collect())  # one row for each shard
    shard = F.lit(0)
    for cut in cuts:
        shard = F.when(id_key(id_col) >= cut["from"], F.lit(cut["shard"])).otherwise(shard)
    (docs.withColumn("shard", shard).repartitionByRange("shard", id_col).sortWithinPartitions("shard", id_col)
     .write.partitionBy("shard").parquet(path))
