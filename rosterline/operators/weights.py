"""Unsupervised agreement weights for member-agent pairs (Fellegi and Sunter, 1969).

Candidate pairs are same-team pairs that share an email, a phone or a name token, or
whose names reach a loose trigram similarity; all-pairs within a team is never built.
Each pair gets an agreement pattern over four fields, patterns are counted in Spark
(at most sixteen rows), and expectation-maximisation on those counts estimates, per
field, the chance of agreement among true matches (m) and among non-matches (u).
A field's agreement weight is log2(m/u), its disagreement weight log2((1-m)/(1-u)), and
a pair's total weight ranks candidates without labels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.functions import trigram
from rosterline.operators.matching import team_candidate_counts
from rosterline.operators.similarity import similarity_join

FIELDS = ["email", "phone", "name_exact", "name_fuzzy"]
# Pairs with at least this share of name trigrams are candidates even without a shared contact.
CANDIDATE_THRESHOLD = (1, 2)


def candidate_pairs(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Same-team (member, agent) pairs sharing a contact or name token, with their
    agreement pattern. What a pair was found by says where it agrees, so nobody's contacts
    are looked up again for each pair."""
    def tokens(df, id_col, emails, phones, name):
        e = df.select("team_id", id_col, F.lit("email").alias("found"), F.explode(F.array_distinct(emails)).alias("t"))
        p = df.select("team_id", id_col, F.lit("phone").alias("found"), F.explode(F.array_distinct(phones)).alias("t"))
        n = df.select("team_id", id_col, F.lit("name_exact").alias("found"), F.lower(name).alias("t"))
        return e.unionByName(p).unionByName(n).filter(F.col("t").isNotNull())

    mt = tokens(pending, "member_id", "email_normalized", "phone_normalized", F.col("member_name"))
    at = tokens(agents, "supabase_uuid", "emails", "phones", F.col("full_name"))
    by_token = mt.join(at, ["team_id", "found", "t"]).select("team_id", "member_id", "supabase_uuid", "found")

    msets = pending.select("team_id", "member_id", trigram.trigrams(F.col("member_name")).alias("tg"))
    asets = agents.filter(F.col("full_name").isNotNull()).select(
        "team_id", "supabase_uuid", trigram.trigrams(F.col("full_name")).alias("tg"))
    fuzzy = trigram.passes("shared", "union", trigram.FUZZY_THRESHOLD)
    by_name = similarity_join(msets, asets, ["team_id"], CANDIDATE_THRESHOLD, "member_id", "supabase_uuid") \
        .select("team_id", F.col("lid").alias("member_id"), F.col("rid").alias("supabase_uuid"),
                F.when(fuzzy, "name_fuzzy").otherwise("name_token").alias("found"))

    return by_token.unionByName(by_name).groupBy("team_id", "member_id", "supabase_uuid").agg(
        *[F.max((F.col("found") == field).cast("int")).alias(field) for field in FIELDS])


def estimate(patterns: list[tuple[tuple[int, ...], int]], iterations: int = 20000, tol: float = 1e-9):
    """EM for a two-class mixture of independent Bernoulli fields, on pattern counts.
    Returns (match share, m per field, u per field)."""
    k = len(FIELDS)
    p, m, u = 0.1, [0.9] * k, [0.1] * k
    eps = 1e-6
    total = sum(n for _, n in patterns)
    if not total:
        return p, m, u
    for _ in range(iterations):
        gm = []
        for g, n in patterns:
            lm = p * math.prod(m[i] if g[i] else 1 - m[i] for i in range(k))
            lu = (1 - p) * math.prod(u[i] if g[i] else 1 - u[i] for i in range(k))
            gm.append(lm / (lm + lu) if lm + lu > 0 else 0.0)
        wm = sum(n * w for (_, n), w in zip(patterns, gm))
        wu = total - wm
        new_p = min(max(wm / total, eps), 1 - eps)
        new_m = [min(max(sum(n * w * g[i] for (g, n), w in zip(patterns, gm)) / (wm or 1), eps), 1 - eps)
                 for i in range(k)]
        new_u = [min(max(sum(n * (1 - w) * g[i] for (g, n), w in zip(patterns, gm)) / (wu or 1), eps), 1 - eps)
                 for i in range(k)]
        delta = abs(new_p - p) + sum(abs(a - b) for a, b in zip(new_m, m)) + sum(abs(a - b) for a, b in zip(new_u, u))
        p, m, u = new_p, new_m, new_u
        if delta < tol:
            return p, m, u
    raise RuntimeError(f"the estimate did not settle in {iterations} steps")


def match_weight_model(spark: SparkSession, pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Per field: m and u probabilities and the agreement and disagreement weights, plus
    the estimated share of a team's pairs that are matches and the number of candidates."""
    pairs = candidate_pairs(pending, agents)
    counted = pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = {tuple(int(r[f]) for f in FIELDS): int(r["n"]) for r in counted}
    n_pairs = sum(patterns.values())
    # Candidates were picked because they agree on something. All other pairs of a team agree on
    # nothing; without them, agreement would look common among strangers.
    everyone = team_candidate_counts(pending, agents).agg(F.sum("pairs")).first()[0] or 0
    none = (0,) * len(FIELDS)
    patterns[none] = patterns.get(none, 0) + max(everyone - n_pairs, 0)
    p, m, u = estimate(list(patterns.items()))
    rows = [(f, m[i], u[i], math.log2(m[i] / u[i]), math.log2((1 - m[i]) / (1 - u[i])), p, n_pairs)
            for i, f in enumerate(FIELDS)]
    return spark.createDataFrame(rows, "field string, m_probability double, u_probability double, "
                                       "agreement_weight double, disagreement_weight double, "
                                       "match_share double, candidate_pairs bigint")


def ranked_candidates(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Candidate pairs with their total match weight and their rank among the member's
    candidates (1 = strongest; ties to the lowest agent key)."""
    w = {r["field"]: (r["agreement_weight"], r["disagreement_weight"]) for r in weights.collect()}
    total = sum((F.when(F.col(f) == 1, F.lit(w[f][0])).otherwise(F.lit(w[f][1])) for f in FIELDS), F.lit(0.0))
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy(F.desc("match_weight"), "supabase_uuid"))
    return (pairs.withColumn("match_weight", total).withColumn("rank", rank.cast("int"))
            .select("member_id", "supabase_uuid", "team_id", *FIELDS, "match_weight", "rank"))
