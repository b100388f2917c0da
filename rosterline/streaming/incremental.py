"""Incremental staging and merging of newly arrived company files.

A file stream over the company landing folder feeds ``foreachBatch``. Each micro-batch
is staged against the staging table as it stands (fingerprints never expire, so a hash
is staged once, by the first batch that holds it) and, when merging, drained into the
golden table with the batch's time as the run time. The stream's checkpoint records
which files were read; a restart resumes after the last committed batch.

A stop can fall between the writes of a batch, which the restart then gets again. The table ``BATCHES`` tells
how far each batch came, so a batch that was staged is only drained, and one that was drained is left alone. Should the stop
fall between a write and its entry there, the write is repeated without effect: no fingerprint is staged twice, and no
processed member is merged again.

No watermark is used: a watermark would let old duplicates back in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators import staging
from rosterline.plans import runs
from rosterline.sources.schemas import COMPANY_INFO_RAW
from rosterline.sources.store import TableStore

BATCHES = "_batches"
STAGED, DRAINED = "staged", "drained"


def company_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Company rows of newly arrived Parquet files, oldest files first."""
    return (spark.readStream.schema(COMPANY_INFO_RAW).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _steps_done(store: TableStore, stream: str, batch_id: int) -> set[str]:
    if not store.version(BATCHES):
        return set()
    entries = store.read(BATCHES).filter((F.col("stream") == stream) & (F.col("batch_id") == batch_id))
    return {r["step"] for r in entries.select("step").distinct().collect()}  # at most two


def _record(store: TableStore, stream: str, batch_id: int, step: str) -> None:
    entry = store.spark.createDataFrame([(stream, batch_id, step, runs.now())], "stream string, batch_id long, step string, at timestamp")
    if store.version(BATCHES):
        store.append(BATCHES, entry)
    else:
        store.write(BATCHES, entry)


def process_batch(store: TableStore, batch: DataFrame, stream: str, batch_id: int, drain: bool = True,
                  on_staged: Callable[[int], None] | None = None) -> None:
    """Stage one micro-batch of a stream and, when ``drain``, fold its members into the golden table. Steps that
    were done before a stop are left out. ``on_staged`` is called with the batch's number between the two."""
    run_ts = runs.now()
    done = _steps_done(store, stream, batch_id)
    if STAGED not in done:
        delta = staging.staging_delta(batch.select(*staging.RAW_COLUMNS), store.read(runs.STAGED))
        runs.append_staged(store, delta, run_ts)
        _record(store, stream, batch_id, STAGED)
    if on_staged:
        on_staged(batch_id)
    if drain and DRAINED not in done:
        runs.merge_drain(store.spark, store, run_ts)
        _record(store, stream, batch_id, DRAINED)


def start(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, drain: bool = True,
          files_per_batch: int = 1, available_now: bool = True, on_staged: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the incremental job. With ``available_now`` it processes every file present
    at start, in batches of ``files_per_batch`` files, then stops. The checkpoint's path names the stream."""
    writer = (company_stream(spark, landing, files_per_batch).writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(store, batch, checkpoint, batch_id, drain, on_staged))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, drain: bool = True,
               files_per_batch: int = 1, on_staged: Callable[[int], None] | None = None) -> None:
    """Process every file present now and wait until the stream stops. A failure is raised."""
    start(spark, landing, store, checkpoint, drain, files_per_batch, True, on_staged).awaitTermination()
