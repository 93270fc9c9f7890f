"""Load-process run log.

Every step of a load appends events: a start event ('INICIO') opens a run and
a closing event ('EXITOSO' or 'ERROR') ends it with its row counts and error.
Folding the append-only events gives one row per run; runs without a closing
event are still open.
"""

from __future__ import annotations

import socket
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.schemas import RUN_EVENTS

STARTED, SUCCEEDED, FAILED = "INICIO", "EXITOSO", "ERROR"

CLOSING_FIELDS = ("status", "event_at", "error_message", "rows_processed", "rows_inserted",
                  "rows_updated")
OPENING_FIELDS = ("process", "batch_id", "user_name", "host_name", "event_at")


def run_log_fold(events: DataFrame) -> DataFrame:
    """One row per run: its process, outcome, times, row counts and error.

    Events logged twice (identical but for the event id) count once. The
    opening event gives process, batch, user and host; the latest non-start
    event gives the outcome. Both are picked with ``min_by``/``max_by``, a
    map-side aggregate per run.
    """
    content = [c for c in events.columns if c != "event_id"]
    unique = events.dropDuplicates(content)
    opening = F.when(F.col("status") == STARTED, F.struct(*OPENING_FIELDS))
    closing = F.when(F.col("status") != STARTED, F.struct(*CLOSING_FIELDS))
    order = F.struct("event_at", "event_id")
    runs = unique.groupBy("run_id").agg(
        F.min_by(opening, F.when(F.col("status") == STARTED, order)).alias("o"),
        F.max_by(closing, F.when(F.col("status") != STARTED, order)).alias("c"))
    started, ended = F.col("o.event_at"), F.col("c.event_at")
    return runs.select(
        "run_id", F.col("o.process").alias("process"),
        F.coalesce(F.col("c.status"), F.lit(STARTED)).alias("status"),
        started.alias("started_at"), ended.alias("ended_at"),
        F.timestamp_diff("SECOND", started, ended).cast("bigint").alias("duration_seconds"),
        F.col("c.error_message").alias("error_message"),
        F.col("c.rows_processed").alias("rows_processed"),
        F.col("c.rows_inserted").alias("rows_inserted"),
        F.col("c.rows_updated").alias("rows_updated"),
        F.col("o.batch_id").alias("batch_id"), F.col("o.user_name").alias("user_name"),
        F.col("o.host_name").alias("host_name")).orderBy("run_id")


def etl_run_durations(runs: DataFrame) -> DataFrame:
    """Per process: runs, successes, failures, open runs, durations and last success."""
    closed = F.col("ended_at").isNotNull()
    return (runs.groupBy("process")
            .agg(F.count("*").alias("runs"),
                 F.count(F.when(F.col("status") == SUCCEEDED, True)).alias("succeeded"),
                 F.count(F.when(F.col("status") == FAILED, True)).alias("failed"),
                 F.count(F.when(~closed, True)).alias("open_runs"),
                 F.avg(F.when(closed, F.col("duration_seconds"))).alias("mean_seconds"),
                 F.max(F.when(closed, F.col("duration_seconds"))).alias("max_seconds"),
                 F.max(F.when(F.col("status") == SUCCEEDED, F.col("ended_at")))
                 .alias("last_success"))
            .orderBy("process"))


def event_rows(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Run events as a DataFrame with the run log's fixed schema, built JVM-side."""
    fields = [f.split(" ", 1) for f in RUN_EVENTS.split(", ")]
    rows = [F.struct(*[F.lit(e.get(name)).cast(kind).alias(name) for name, kind in fields])
            for e in events]
    return spark.range(1).select(F.inline(F.array(*rows)))


def make_event(event_id: int, run_id: int, process: str, status: str, at: datetime,
               batch_id: str, user_name: str | None, error: str | None = None,
               processed: int | None = None, inserted: int | None = None,
               updated: int | None = None) -> dict:
    """One run-log event; the host is this driver's host name."""
    return {"event_id": event_id, "run_id": run_id, "process": process, "status": status,
            "event_at": at, "error_message": error, "rows_processed": processed,
            "rows_inserted": inserted, "rows_updated": updated, "batch_id": batch_id,
            "user_name": user_name, "host_name": socket.gethostname()}
