"""How operators tell rows apart, and the shared folder their checkpoints go to.

A document is known by its id together with a hash of its text. So rows that repeat an id
with another text stay apart, and rows that repeat both get equal results. A null id is
an id of its own that sorts before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.session import shared_folder

NO_ID = -(1 << 63)
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COMMON = 1000  # a group is common if more than one row in so many belongs to it


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (long, never null), ``tag`` (hash of the text) and ``text`` of each row."""
    return docs.select(id_key(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("tag"),
                       F.col(text_col).alias("text"))


def id_key(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def plain_id(column: str) -> Column:
    """The id as it was given."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def settle(df: DataFrame) -> DataFrame:
    """Compute once and keep in the folder that all executors share. What was shuffled on the way leaves the disk at once."""
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a plan of its own, which nobody runs again
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size_col: str) -> DataFrame:
    """Give each row what is known of its group. ``groups`` has one row for each group, with its number of ``rows``.
    Common groups would burden one task each; there are fewer than ``COMMON`` of them, so these are broadcast."""
    common = F.broadcast(groups.filter(F.col(size_col) * COMMON > rows.count()))
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(groups, keys))


def fold_ascii(text: str | Column) -> Column:
    """Lower-case A-Z and nothing else. Texts of ASCII alone take the quicker function."""
    text = F.col(text) if isinstance(text, str) else text
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
