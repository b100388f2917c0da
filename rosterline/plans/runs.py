"""Merge runs, the run log, and the end-to-end job.

Each run writes, in order, the golden table, the ids of the members it settled and the run log (see
``sources.store``). Of the golden table it writes only the slices that hold its keys. ``staged_members`` is the
staging table with those members marked. The run's candidate records are written once to
the run's own folder and read back, so matching is computed once although the upsert,
the processed flags and the count all read it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import matching, merge, quality, staging
from rosterline.sources.schemas import UNIFIED_MERGE_LOGS
from rosterline.sources.store import SetApart, Successor, TableStore

RAW, AGENTS, STAGED, GOLDEN, LOGS = ("company_info_raw", "new_agents", "unified_company_member",
                                     "new_unified_agents", "unified_merge_logs")
VIOLATIONS = "_violations"

# Members settled since the staging table was last written as a whole. After this many runs they are noted there.
SETTLED = "_settled"
RUNS_APART = 24


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class RunResult:
    """Outcome of one merge run: its log row and the tables it wrote."""
    log: DataFrame
    golden: DataFrame
    staged: DataFrame
    total_processed: int


def next_run_id(logs: DataFrame) -> int:
    """The previous largest run id plus one; 1 for an empty log."""
    top = logs.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def log_row(spark: SparkSession, run_id: int, started: dt.datetime, finished: dt.datetime | None,
            total: int | None, status: str, error: str | None = None) -> DataFrame:
    values = (run_id, started, finished, total, status, error)
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, UNIFIED_MERGE_LOGS)])


def write_log(store: TableStore, row: DataFrame) -> DataFrame:
    """Replace or add the row of one run id in the log."""
    run_id = row.first()["id"]
    logs = store.read(LOGS).filter(F.col("id") != F.lit(run_id))
    return store.write(LOGS, logs.unionByName(row))


def report_violations(store: TableStore, table: str, rows: DataFrame) -> None:
    """Add every declared rule that new rows break to the table ``VIOLATIONS``.

    Such rules (a malformed team id, say) are broken by what was delivered. The rows are kept and
    the run carries on, so one bad row never holds up the others."""
    found = quality.constraint_violations({table: rows})
    if not store.version(VIOLATIONS):
        store.write(VIOLATIONS, found)
    elif not found.isEmpty():
        store.append(VIOLATIONS, found)


def only_valid_scores(golden: DataFrame) -> DataFrame:
    """Make a write of these rows fail on a score out of range, which only a fault in the merge
    can cause. The snapshot then stays unfinished and is never read."""
    score = F.col("confidence_score")
    fault = F.raise_error(F.concat(F.lit("score_range: "), score.cast("string")))
    return golden.withColumn("confidence_score", F.when((score < 0) | (score > 100), fault.cast("int")).otherwise(score))


def append_staged(store: TableStore, delta: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add new members to the staging table, report what they break, and return the new state."""
    staged = store.append(STAGED, staging.new_staging_rows(delta, run_ts))
    report_violations(store, STAGED, store.newest(STAGED))
    return staged


def staged_members(store: TableStore) -> DataFrame:
    """The staging table with the flags of members that merge runs have settled."""
    staged = store.read(STAGED)
    return merge.mark_processed(staged, store.read(SETTLED)) if store.version(SETTLED) else staged


def pending_members(store: TableStore) -> DataFrame:
    """Members that wait for a merge run."""
    staged = store.read(STAGED)
    if store.version(SETTLED):
        staged = staged.join(store.read(SETTLED).select(F.col("member_id").alias("id")), "id", "left_anti")
    return matching.pending_members(staged)


def settle_members(store: TableStore, winners: DataFrame) -> DataFrame:
    """Mark the members of ``winners`` processed; returns the staging table as it then is.

    Only their ids are written. The staging table itself is rewritten once in ``RUNS_APART`` runs."""
    staged = merge.mark_processed(staged_members(store), winners)
    ids = winners.select("member_id")
    if not store.version(SETTLED):
        store.write(SETTLED, ids)
    else:
        store.append(SETTLED, ids)
    return note_settled(store) if len(store.paths(SETTLED)) >= RUNS_APART else staged


def note_settled(store: TableStore) -> DataFrame:
    """Write the flags of settled members into the staging table and start their list anew. After a stop between the
    two the list says what the table says already."""
    staged = store.write(STAGED, staged_members(store))
    store.write(SETTLED, store.spark.createDataFrame([], "member_id string"))
    return staged


def with_lineage(batch: DataFrame, combined: DataFrame) -> DataFrame:
    """Add to each batch record a JSON object of the member and agent ids that fed it."""
    lineage = merge.golden_lineage(combined).select(*merge.GOLDEN_KEY, "source_metadata")
    return batch.join(lineage, merge.GOLDEN_KEY, "left")


def candidate_records(spark: SparkSession, store: TableStore, tag: str) -> DataFrame:
    """Every pending member's candidate record, computed once and stored for the run."""
    pending = pending_members(store)
    agents = matching.eligible_agents(store.read(AGENTS))
    combined = merge.combine_records(pending, agents, matching.best_match(pending, agents))
    return store.write(f"_runs/{tag}", combined)


def _logged(spark: SparkSession, store: TableStore, body, started: dt.datetime | None = None) -> RunResult:
    """Run ``body(run_id)`` between a 'running' and a final log row. A failure is logged
    as 'failed' with its message and raised again. ``started`` is when the run began,
    if that was before this call."""
    started = started or now()
    run_id = next_run_id(store.read(LOGS))
    write_log(store, log_row(spark, run_id, started, None, None, "running"))
    try:
        golden, staged, total = body(run_id)
    except Exception as exc:
        write_log(store, log_row(spark, run_id, started, now(), None, "failed", str(exc)))
        raise
    log = write_log(store, log_row(spark, run_id, started, now(), total, "completed"))
    return RunResult(log.filter(F.col("id") == run_id), golden, staged, total)


def _upsert_checked(store: TableStore, batch: DataFrame, run_ts: dt.datetime, apart: DataFrame | None = None) -> DataFrame:
    try:
        golden = store.upsert(GOLDEN, batch, merge.GOLDEN_KEY, lambda rows, new: only_valid_scores(
            merge.upsert_golden(rows, new, run_ts)), apart)
    except Exception as failed:
        if "score_range: " in str(failed):
            raise ValueError(f"{GOLDEN}: {failed}") from failed
        raise
    report_violations(store, GOLDEN, golden.join(batch.select(*merge.GOLDEN_KEY), merge.GOLDEN_KEY, "left_semi"))
    return golden


def _settle(store: TableStore, winners: DataFrame, run_id: int, run_ts: dt.datetime):
    """Write a run's winners into the golden table and mark their members processed."""
    winners = store.write(f"_runs/winners-{run_id}", winners)
    golden = _upsert_checked(store, winners, run_ts)
    return golden, settle_members(store, winners), winners.count()


def merge_batch(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None,
                lineage: bool = False, started: dt.datetime | None = None) -> RunResult:
    """One merge run: upsert one record per exact name and team, mark the winners
    processed and log the run with the number of members it marked. With ``lineage``,
    inserted records get the ids of the members and agents that fed them as metadata
    (otherwise '{}')."""
    run_ts = run_ts or now()

    def body(run_id):
        combined = candidate_records(spark, store, f"batch-{run_id}")
        winners = merge.final_dedup(combined)
        if lineage:
            winners = with_lineage(winners, combined.join(winners.select("member_id"), "member_id", "left_semi"))
        return _settle(store, winners, run_id, run_ts)

    return _logged(spark, store, body, started)


def merge_drain(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None,
                lineage: bool = False) -> RunResult:
    """The end state of repeating the merge run until nothing is pending, in one pass:
    every pending member is folded into its key and marked processed."""
    run_ts = run_ts or now()

    def body(run_id):
        combined = candidate_records(spark, store, f"drain-{run_id}")
        folded = merge.drain_records(combined)
        if lineage:
            folded = with_lineage(folded, combined)
        folded = store.write(f"_runs/folded-{run_id}", folded)
        golden = _upsert_checked(store, folded, run_ts)
        return golden, settle_members(store, combined), combined.count()

    return _logged(spark, store, body)


def merge_until_settled(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None,
                        ) -> list[int]:
    """Repeat merge runs until one marks nothing processed; the members each run marked.

    Each run settles one member per golden key, so this takes one run more than the
    largest number of pending members on one key; ``merge_drain`` reaches the same
    golden table in one pass. The first run matches all members and notes in which run
    each is settled; the master list must not change until the last one.

    Every key of a later run was in the run before it. So the first run sets the golden records of
    keys with more members apart, and each later run reads and writes only those that it changes.
    """
    run_ts = run_ts or now()
    series = None

    def first(run_id):
        nonlocal series
        records = merge.with_run_number(candidate_records(spark, store, f"series-{run_id}-records"))
        series = RunSeries(store, f"series-{run_id}", records)
        winners = series.winners(1)
        golden = _upsert_checked(store, winners, run_ts, winners.filter("more_wait").select(*merge.GOLDEN_KEY))
        return golden, settle_members(store, winners), winners.count()

    counts = [_logged(spark, store, first).total_processed]
    return counts + later_runs(store, series, run_ts) if counts[0] else counts


class RunSeries:
    """Records of ``merge.with_run_number``, stored so that each run finds its own without reading the others."""

    def __init__(self, store: TableStore, tag: str, records: DataFrame):
        self.store, self.folder = store, f"{store.root}/_runs/{tag}"
        self.schema = records.drop("run_number").schema
        records.hint("rebalance", "run_number").write.partitionBy("run_number").parquet(self.folder)

    def winners(self, number: int) -> DataFrame:
        """The records that a run settles, one for each key."""
        if not self.has(number):
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(f"{self.folder}/run_number={number}")

    def has(self, number: int) -> bool:
        return self.store.exists(f"{self.folder}/run_number={number}")


def later_runs(store: TableStore, series: RunSeries, run_ts: dt.datetime) -> list[int]:
    """The runs of a series after its first, up to one that marks nothing; the members each marked.

    Each writes the golden table, the ids of its members and the log. Rules that a golden record breaks were
    reported by the first run: later ones add contacts and raise scores, which are checked as they are written."""
    run_id, counts, entries = next_run_id(store.read(LOGS)), [], None
    golden, settled, logs = SetApart(store, GOLDEN), Successor(store, SETTLED), Successor(store, LOGS)

    def log(*rows):
        nonlocal entries
        kept = [] if entries is None else [entries.filter(F.col("id") < rows[0][0])]
        new = [log_row(store.spark, *row) for row in rows]
        entries = logs.replace_added(reduce(DataFrame.unionByName, kept + new).coalesce(1))  # one row for each run

    started = now()
    log((run_id, started, None, None, "running"))
    while not counts or counts[-1]:
        number, total = len(counts) + 2, 0
        try:
            if series.has(number):
                winners = series.winners(number)
                golden.upsert(winners, lambda rows, new: only_valid_scores(
                    merge.update_golden(rows, new, run_ts, "more_wait")), "more_wait" if series.has(number + 1) else None)
                marked = Observation()
                settled.append(winners.select("member_id").observe(marked, F.count(F.lit(1)).alias("members")))
                total = marked.get["members"]
        except Exception as exc:
            log((run_id, started, now(), None, "failed", str(exc)))
            raise
        counts.append(total)
        done = (run_id, started, now(), total, "completed")
        run_id, started = run_id + 1, now()
        log(done, *([(run_id, started, None, None, "running")] if total else []))
    return counts


def stage(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stage one against the current staging table: appends the new fingerprints
    (existing rows are never rewritten) and returns the whole new state."""
    run_ts = run_ts or now()
    staged = store.read(STAGED)
    return append_staged(store, staging.staging_delta(store.read(RAW), staged), run_ts)


def full_run(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stage new members, then one merge run; returns the run's log row.

    A failure in either stage leaves a 'failed' log row and is raised again; a rerun
    reaches the state of a clean run, since staging skips known fingerprints and the
    merge is idempotent.
    """
    run_ts = run_ts or now()
    started = now()
    try:
        stage(spark, store, run_ts)
    except Exception as exc:
        run_id = next_run_id(store.read(LOGS))
        write_log(store, log_row(spark, run_id, started, now(), None, "failed", str(exc)))
        raise
    return merge_batch(spark, store, run_ts, started=started).log
