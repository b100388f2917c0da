"""Reports on researched companies: who joined or left their pages, and which websites they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import text
from rosterline.operators import staging


def site_hosts(raw: DataFrame) -> DataFrame:
    """Per website host: its distinct companies and teams, and when it was last delivered."""
    return (raw.select(text.site_host("website").alias("host"), F.lower("research_uuid").alias("company"),
                       F.lower("team_id").alias("team"), "ingested_at")
            .filter(F.col("host") != "")
            .groupBy("host").agg(F.countDistinct("company").alias("companies"), F.countDistinct("team").alias("teams"),
                                 F.max("ingested_at").alias("last_seen")))


def roster_changes(raw: DataFrame) -> DataFrame:
    """Names that joined or left a company's page between one delivery and the next.

    A name has joined when its own previous delivery isn't the company's previous one, and left
    when the same holds for the next one; so each name is compared within its own few rows.
    """
    delivery = ["research_uuid", "ingested_at"]
    in_order = Window.partitionBy("research_uuid").orderBy("ingested_at")
    deliveries = (staging.member_array_companies(raw).select(*delivery).distinct()
                  .withColumns({"before": F.lag("ingested_at").over(in_order), "after": F.lead("ingested_at").over(in_order)}))
    names = (staging.member_fields(staging.flatten_members(raw)).filter(F.col("member_name").isNotNull())
             .select(*delivery, F.lower("member_name").alias("member_name")).distinct())
    own = Window.partitionBy("research_uuid", "member_name").orderBy("ingested_at")
    joined = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.lag("ingested_at").over(own))
    left = F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.lead("ingested_at").over(own))
    changes = F.array(F.when(joined, F.struct(F.col("ingested_at").alias("at"), F.lit("joined").alias("change"))),
                      F.when(left, F.struct(F.col("after").alias("at"), F.lit("left").alias("change"))))
    # The list of deliveries grows with the pages, so it is never sent whole to every machine.
    return (names.join(deliveries.hint("merge"), delivery).withColumn("changes", F.array_compact(changes))
            .select("research_uuid", "member_name", F.explode("changes").alias("c"))
            .select("research_uuid", F.col("c.at").alias("ingested_at"), "member_name", "c.change"))
