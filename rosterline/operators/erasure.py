"""Removal of people from every table, by email address.

Addresses are compared trimmed of spaces and lower-cased. Whether something goes depends only on the list
of addresses it holds: so rows are found by that list rather than by key, and rows that share a key with a
person who asked to be removed stay if they don't hold the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions import jsontext, text

PAGES = "company_info_raw"

# The other tables: what their count is called, and the column that holds the addresses.
HOLDERS = {"unified_company_member": ("staged_members", "email_normalized"), "new_unified_agents": ("golden_records", "emails"),
           "new_agents": ("master_agents", "email_clean")}
COUNTS = ["page_members", *[count for count, _ in HOLDERS.values()]]


def addresses(items) -> Column:
    """Distinct addresses of a list in the form in which they are compared, without blank ones."""
    return F.array_distinct(F.filter(F.transform(items, lambda e: F.lower(F.trim(e))), lambda e: e != ""))


def _held(table: str, column: str) -> Column:
    return addresses(jsontext.string_array(column) if table == "new_agents" else F.col(column))


def _elements() -> Column:
    return jsontext.variant_array(jsontext.parse(jsontext.keep_numbers("team_members")))


def _element_emails(element) -> Column:
    return text.normalize_emails(jsontext.field_text(element, "email"))


def requested(requests: DataFrame) -> DataFrame:
    """The distinct addresses in column ``email`` in the form in which they are compared."""
    return requests.select(F.explode(addresses(F.array("email"))).alias("email")).distinct()


def holdings(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Per address of ``requested``: how many people on pages, and rows of the other tables, hold it."""
    pages = tables[PAGES].select(F.explode(_elements()).alias("m"))
    found = pages.select(F.lit("page_members").alias("place"), F.explode(_element_emails("m")).alias("email"))
    for table, (count, column) in HOLDERS.items():
        found = found.unionByName(tables[table].select(F.lit(count).alias("place"), F.explode(_held(table, column)).alias("email")))
    counts = found.groupBy("email").agg(*[F.count_if(F.col("place") == c).alias(c) for c in COUNTS])
    return requests.select("email").join(counts, "email", "left").select("email", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])


def rows_without(rows: DataFrame, table: str, requests: DataFrame) -> DataFrame:
    """The rows of a table other than the pages that hold no requested address."""
    column = HOLDERS[table][1]
    lists = (rows.select(F.col(column).alias("list"), F.explode(_held(table, column)).alias("email"))
             .join(requests.select("email"), "email", "left_semi").select("list").distinct())
    return rows.join(lists, rows[column] == lists["list"], "left_anti")


def pages_without(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The pages without people who hold a requested address. What stays keeps its JSON text and order."""
    key = F.sha2("team_members", 256)
    gone = (pages.select(key.alias("page"), F.explode(_elements()).alias("m"))
            .select("page", F.explode(_element_emails("m")).alias("email")).join(requests.select("email"), "email", "left_semi")
            .groupBy("page").agg(F.collect_set("email").alias("gone")))  # no longer than the page
    left = F.filter(jsontext.array_items("team_members"), lambda m: ~F.arrays_overlap(
        _element_emails(jsontext.parse(jsontext.keep_numbers(m))), F.col("gone")))
    kept = F.concat(F.lit("["), F.array_join(left, ","), F.lit("]"))
    return (pages.withColumn("page", key).join(gone, "page", "left")
            .withColumn("team_members", F.when(F.col("gone").isNotNull(), kept).otherwise(F.col("team_members"))).select(*pages.columns))
