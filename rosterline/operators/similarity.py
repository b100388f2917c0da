"""Set-similarity join on word-trigram sets, with prefix filtering.

Joining on every shared trigram makes common trigrams (a frequent surname start, say)
pair almost everything with everything. Instead, each set's trigrams are put in one
global order, rarest first, and two sets are paired only when they share one of their
first ``n - ceil(t * n) + 1`` trigrams. Any pair reaching similarity ``t`` shares such a
trigram, so no true pair is lost (Chaudhuri, Ganti and Kaushik, ICDE 2006; Vernica,
Carey and Li, SIGMOD 2010).

The order only has to be the same for all sets. It goes by how often trigrams of one hash
value occur, then by the trigram, so that the counts are one short array and each set is
ordered where it is read.

The join condition then compares the full sets, in integers, so that only similar pairs
are ever written or shuffled. Two upper bounds on what two sets can share first rule out
most pairs. Both lose no true pair:

* after a shared trigram, no more can follow than the shorter remainder of the two ordered
  sets (Xiao et al., PPJoin, WWW 2008). The pair's first shared trigram always passes;
* each set has a 64-bit signature with one bit set per trigram. Every bit that differs
  stands for at least one trigram that only one set has.

A pair is kept at its first shared trigram alone, and so comes out once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions import trigram


_SIGNATURE = "aggregate(tg, 0L, (bits, g) -> bits | shiftleft(1L, CAST(pmod(xxhash64(g), 64) AS INT)))"

# Number of hash values for which trigrams are counted.
COUNTED = 1 << 13


def _hash_value(g) -> Column:
    return F.pmod(F.xxhash64(g), F.lit(COUNTED)).cast("int")


def _counts(sets: DataFrame) -> Column:
    """How many trigrams of all sets have each hash value, as an array."""
    every = sets.sparkSession.range(0, COUNTED, 1, 1).select(F.col("id").cast("int").alias("value"), F.lit(0).alias("n"))
    seen = sets.select(F.explode("tg").alias("g")).select(_hash_value("g").alias("value"), F.lit(1).alias("n"))
    counts = seen.unionAll(every).groupBy("value").agg(F.sum("n").alias("n"))
    in_order = F.array_sort(F.collect_list(F.struct("value", "n")))
    return counts.agg(F.transform(in_order, lambda c: c["n"]).alias("counts")).scalar()


def _prefixes(sets: DataFrame, on: list[str], counts: Column, threshold, side: str) -> DataFrame:
    """Each set's rarest trigrams ``g``, with the set's hash and, as a struct, its id, its ordered
    trigrams, its signature and the trigram's place in the order."""
    placed = F.transform("tg", lambda g: F.struct(F.get("counts", _hash_value(g)).alias("n"), g.alias("g")))
    ordered = (sets.withColumn("counts", counts)
               .select(*on, "sid", "h", F.expr(_SIGNATURE).alias("bits"), F.array_sort(placed)["g"].alias("tg")))
    first = F.slice("tg", F.lit(1), trigram.prefix_length(F.size("tg"), threshold).cast("int"))
    return (ordered.select(*on, "sid", "h", "bits", "tg", F.posexplode(first).alias("place", "g"))
            .select(*on, "g", F.col("h").alias(f"{side}h"), F.struct("sid", "tg", "bits", "place").alias(side)))


def _can_reach(threshold) -> Column:
    """Whether sets ``l`` and ``r``, met at a shared trigram, can still reach the threshold:
    shared / (sizes - shared) >= num / den, with an upper bound in place of shared."""
    num, den = threshold
    sizes = F.size("l.tg") + F.size("r.tg")
    needed = sizes * num
    by_place = F.least(F.size("l.tg") - F.col("l.place"), F.size("r.tg") - F.col("r.place"))
    by_bits = sizes - F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits")))
    return (by_place * (num + den) >= needed) & (by_bits * (num + den) >= needed * 2)


def candidate_pairs(lsets: DataFrame, rsets: DataFrame | None, on: list[str], threshold) -> DataFrame:
    """Pairs of sets that reach the threshold, with the hashes ``lh``, ``rh`` of their ids; with
    ``rsets=None`` pairs within ``lsets``, each once."""
    counts = _counts(lsets if rsets is None else rsets)
    left = _prefixes(lsets, on, counts, threshold, "l")
    right = _prefixes(lsets if rsets is None else rsets, on, counts, threshold, "r")
    both = F.array_intersect("l.tg", "r.tg")
    sizes = F.size("l.tg") + F.size("r.tg")
    alike = F.when(_can_reach(threshold), (F.get(both, F.lit(0)) == F.col("g"))
                   & trigram.passes(F.size(both), sizes - F.size(both), threshold)).otherwise(F.lit(False))
    if rsets is None:
        alike = (F.col("lh") <= F.col("rh")) & alike
    # Spark judges lists far too small and would broadcast them.
    return (left.join(right.hint("merge"), on + ["g"]).filter(alike)
            .select(*on, "lh", "rh", F.col("l.sid").alias("lid"), F.col("r.sid").alias("rid"),
                    F.size(both).alias("shared"), (sizes - F.size(both)).alias("union")))


def similarity_join(left: DataFrame, right: DataFrame | None, on: list[str], threshold,
                    left_id: str = "lid", right_id: str = "rid") -> DataFrame:
    """Pairs of sets whose similarity reaches ``threshold``.

    ``left`` and ``right`` hold the ``on`` columns, a unique id column and ``tg``, a
    distinct trigram array. With ``right=None`` the left side is joined with itself and
    each unordered pair is returned once, with ``lid < rid``.
    Returns ``on``, ``lid``, ``rid``, ``shared``, ``union``.
    """
    def prepare(df, id_col):
        return (df.select(*on, F.col(id_col).alias("sid"), "tg").filter(F.size("tg") > 0)
                .withColumn("h", F.xxhash64("sid")))

    pairs = candidate_pairs(prepare(left, left_id), None if right is None else prepare(right, right_id), on, threshold)
    if right is None:
        # Each pair met once, oriented by hash; sets sharing one hash meet in both orders.
        pairs = (pairs.filter((F.col("lh") < F.col("rh")) | (F.col("lid") < F.col("rid")))
                 .withColumns({"lid": F.least("lid", "rid"), "rid": F.greatest("lid", "rid")}))
    return pairs.select(*on, "lid", "rid", "shared", "union")
