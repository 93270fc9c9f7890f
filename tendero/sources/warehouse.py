"""Written warehouse tables on plain Parquet.

No transactional table format is assumed, so updates are expressed as new
files:

* dimensions are written as **snapshots**, each in a new
  folder that no reader is using; a small ``_snapshots`` table records which
  folder is current (a handle reads it once and then tracks its own writes,
  so one writer per warehouse is assumed);
* a merge into a dimension writes only the rows that it adds or changes, beside the
  snapshot; readers put them in place of the old ones by key. Every so many merges
  the whole dimension is written anew;
* the sales fact is appended in ``month_key`` / ``batch_id`` partitions with
  dynamic partition overwrite, so a retry of a batch replaces exactly its own
  output and never duplicates it;
* a repair of the fact writes all its lines as a snapshot; later loads append
  to a folder of that snapshot, so one registry entry switches both;
* staging feeds are never rewritten: the staging ids each batch consumed are
  appended to a ``<feed>_consumed`` log by range of ids, and a feed's state is the
  source feed with those ids flagged processed;
* the run log is an append-only table of events.

Every write goes to a folder under ``root``; nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.errors import AnalysisException

from tendero.operators.runlog import FAILED, STARTED, SUCCEEDED, event_rows, make_event
from tendero.operators.scd import latest_per_key
from tendero.schemas import POS_FEED, RUN_EVENTS, TABLES
from tendero.sources.tables import read_table

REGISTRY = "_snapshots"
REGISTRY_SCHEMA = "table_name STRING, snapshot_id STRING, path STRING, written_at TIMESTAMP, changes BOOLEAN"
CHANGES_KEPT = 50  # merges into a dimension until it is written as a whole again
FACT_TABLE = "ticket_facts"
QUARANTINE = "sales_quarantine"
PINS = "pos_pins"
RUN_LOG = "run_events"
SNAPSHOT_FOLDERS = {FACT_TABLE: f"{FACT_TABLE}_repaired"}  # else under the table's own name
CONSUMED_SCHEMA = "staging_id BIGINT, member STRING, consumed_at TIMESTAMP_NTZ, id_range BIGINT, batch_id STRING"
ID_RANGE_BITS = 20  # 2^20 staging ids share a partition of the record of consumed rows


def batch_schema(table: str) -> str:
    """Columns of a side table. Fixed, as batch ids in folder names would else be read as numbers or dates."""
    if table.endswith("_consumed"):
        return CONSUMED_SCHEMA
    if table == PINS:
        return POS_FEED
    feed = POS_FEED if table == QUARANTINE else TABLES[table.removesuffix("_quarantine")]
    return f"{feed}, reason STRING"


def fact_layout(facts: DataFrame) -> DataFrame:
    """Fact rows with their month, dealt for writing.

    Rows are range-partitioned on (date_key, store_key, sales_key) so each
    task writes a few contiguous months and even one very busy store-day can
    be split between tasks; files are sorted so row-group statistics prune
    by date and store.
    """
    return (facts.withColumn("month_key", F.floor(F.col("date_key") / 100).cast("int"))
            .repartitionByRange("date_key", "store_key", "sales_key")
            .sortWithinPartitions("date_key", "store_key"))


class Warehouse:
    """The tables one warehouse keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshots: dict[str, list[str]] | None = None
        self._last_run: int | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        """Whether a table was ever written (naming its folder in a scan fails otherwise)."""
        try:
            self.spark.read.schema("batch_id STRING").parquet(path)
        except AnalysisException:
            return False
        return True

    # ------------------------------------------------------------ snapshots

    def write_snapshot(self, df: DataFrame, table: str, snapshot_id: str | None = None,
                       partition_by: str | None = None) -> str:
        """Write ``df`` as a new snapshot of ``table`` and make it current."""
        snapshot_id = snapshot_id or uuid.uuid4().hex
        path = f"{self.path(SNAPSHOT_FOLDERS.get(table, table))}/snapshot={snapshot_id}"
        writer = df.write.mode("overwrite")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        self._register(table, snapshot_id, path, changes=False)
        return path

    def write_changes(self, changed: DataFrame, table: str, whole: DataFrame) -> None:
        """Bring the snapshot of ``table`` up to date with its ``changed`` rows, old keys and new ones.

        The table's first column is its key. ``whole``, the table with the changes, is
        written only if there is no snapshot or ``CHANGES_KEPT`` sets of changes wait.
        """
        folders = self._registry().get(table, [])
        if not 0 < len(folders) <= CHANGES_KEPT:
            self.write_snapshot(whole, table)
            return
        change_id = uuid.uuid4().hex
        path = f"{folders[0]}-changes/{change_id}"
        changed.withColumn("change_number", F.lit(len(folders))).write.parquet(path)
        self._register(table, change_id, path, changes=True)

    def _register(self, table: str, snapshot_id: str, path: str, changes: bool) -> None:
        folders = self._registry().get(table, []) if changes else []
        entry = self.spark.range(1).select(
            F.lit(table).alias("table_name"), F.lit(snapshot_id).alias("snapshot_id"),
            F.lit(path).alias("path"), F.current_timestamp().alias("written_at"), F.lit(changes).alias("changes"))
        entry.write.mode("append").parquet(self.path(REGISTRY))
        self._registry()[table] = [*folders, path]

    def _registry(self) -> dict[str, list[str]]:
        """Per table, the folder of its latest snapshot and those of the changes since, in order.

        Read from the registry once per handle.
        """
        if self._snapshots is None:
            self._snapshots = {}
            if self._exists(self.path(REGISTRY)):
                entry = F.struct("written_at", "path")
                tables = (self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.path(REGISTRY))
                          .groupBy("table_name")
                          .agg(F.max(F.when(~F.coalesce("changes", F.lit(False)), entry)).alias("whole"),
                               F.array_sort(F.collect_list(F.when(F.col("changes"), entry))).alias("changes")))
                since = F.filter("changes", lambda e: e["written_at"] > F.col("whole.written_at"))
                folders = F.concat(F.array("whole.path"), F.transform(since, lambda e: e["path"]))
                self._snapshots = {r[0]: r[1] for r in tables.select("table_name", folders).collect()}
        return self._snapshots

    def current_path(self, table: str) -> str | None:
        """Folder of the latest snapshot of ``table``, or None if it has none."""
        return self._registry().get(table, [None])[0]

    def current(self, table: str, schema: str | None = None,
                fallback: DataFrame | None = None) -> DataFrame | None:
        """The current snapshot of ``table`` with the changes since, else ``fallback``."""
        folders = self._registry().get(table)
        if not folders:
            return fallback
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        whole = reader.parquet(folders[0])
        if len(folders) == 1:
            return whole
        key = whole.columns[0]
        numbered = StructType([*whole.schema.fields, StructField("change_number", IntegerType())])
        changed = latest_per_key(self.spark.read.schema(numbered).parquet(*folders[1:]), key, ["change_number"])
        return whole.join(changed.select(key), key, "left_anti").unionByName(changed.drop("change_number"))

    def read_parts(self, table: str, schema: str) -> DataFrame:
        """A table that is written part by part; no rows before the first."""
        if not self._exists(self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    # ------------------------------------------------------------ facts

    def _loads_path(self) -> str:
        """Folder of the lines loaded since the last repair of the fact, or since the start."""
        repaired = self.current_path(FACT_TABLE)
        return f"{repaired}-loads" if repaired else self.path(FACT_TABLE)

    def append_facts(self, facts: DataFrame) -> int:
        """Append fact rows by month and batch; returns the number of rows written.

        A rerun of a batch replaces its files. The count is observed above the
        range exchange (whose sampling pass would otherwise count rows too)
        while writing, so it costs no second pass over the rows.
        """
        written = Observation("fact_rows")
        (fact_layout(facts).observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_key", "batch_id").parquet(self._loads_path()))
        return int(written.get.get("rows", 0))

    def replace_facts(self, facts: DataFrame) -> None:
        """Make ``facts`` the whole fact; the former one stays readable until they are written."""
        self.write_snapshot(fact_layout(facts), FACT_TABLE, partition_by="month_key")

    def facts(self, schema: str) -> DataFrame:
        """The loaded fact with its ``month_key`` partition column, for reports.

        Filters on ``month_key`` prune whole month folders before any file is
        opened; ``daily_kpis`` adds one automatically.
        """
        return self.spark.read.schema(f"{schema}, month_key INT").parquet(self._loads_path())

    def loaded_facts(self) -> DataFrame:
        """The lines loaded since the last repair; no rows if there are none."""
        schema = TABLES[FACT_TABLE]
        if not self._exists(self._loads_path()):
            return self.spark.createDataFrame([], schema)
        return self.facts(schema).select(*[c.split(" ")[0] for c in schema.split(", ")])

    def base_facts(self, given: DataFrame) -> DataFrame:
        """What the last repair left of all lines, else the ``given`` ones."""
        repaired = self.current(FACT_TABLE, TABLES[FACT_TABLE])
        return given if repaired is None else repaired.drop("month_key")

    def whole_fact(self, given: DataFrame) -> DataFrame:
        """Every sale line: the ``given`` ones and all loaded ones, as the last repair left them."""
        return self.base_facts(given).unionByName(self.loaded_facts())

    def batch_facts(self, batch_id: str) -> DataFrame:
        """The lines that one batch loaded, wherever a repair since has put them."""
        loaded = self.loaded_facts()
        return self.whole_fact(loaded.limit(0)).where(F.col("batch_id") == batch_id)

    def loaded_partitions(self) -> DataFrame:
        """Month and batch of every line loaded since the last repair; no column of the files is read."""
        if not self._exists(self._loads_path()):
            return self.spark.createDataFrame([], "month_key INT, batch_id STRING")
        return self.facts(TABLES[FACT_TABLE]).select("month_key", "batch_id")

    # ------------------------------------------------------------ summaries of the fact

    def _summary_path(self, name: str) -> str:
        """Summaries belong to one state of the fact, which a repair replaces."""
        repaired = self.current_path(FACT_TABLE)
        return f"{self.path(name)}/{repaired.rsplit('=', 1)[1] if repaired else 'start'}"

    def has_summary(self, name: str) -> bool:
        return self._exists(self._summary_path(name))

    def read_summary(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._summary_path(name))

    def write_summary(self, name: str, rows: DataFrame, by: str) -> None:
        """Replace the partitions that ``rows`` fall into, and no others."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(self._summary_path(name)))

    # ------------------------------------------------------------ side tables

    def write_batch(self, df: DataFrame, table: str, batch_id: str | Column) -> str:
        """Write one batch's rows of a side table (quarantine, pins), replacing a retry.

        A column as ``batch_id`` writes several batches at once.
        """
        path = self.path(table)
        (df.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
        return path

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """One batch of a side table (pruned by partition); no rows if it was never written."""
        return self.batches(table).where(F.col("batch_id") == batch_id)

    def batches(self, table: str) -> DataFrame:
        """All batches of a side table."""
        return self.read_parts(table, batch_schema(table))

    # ------------------------------------------------------------ staging feeds

    def staged(self, name: str, given: DataFrame) -> DataFrame:
        """Staged rows as this warehouse last rewrote them, and the ``given`` ones that came since."""
        rewritten = self.current(name, TABLES[name])
        if rewritten is None:
            return given
        return rewritten.unionByName(given.join(rewritten, "staging_id", "left_anti").select(*rewritten.columns))

    def mark_consumed(self, feed: str, consumed: DataFrame, batch_id: str | Column,
                      at: datetime | None = None, member: Column | None = None) -> None:
        """Record the staging ids a batch consumed from ``feed``, and when; a retry replaces them.

        ``member`` is the business key that a row is about, for ``not_superseded``.
        Only ids are written, by range of ids and batch, so flagging rows costs
        the size of the batch, never a rewrite of the whole feed.
        """
        ids = consumed.select("staging_id", F.lit(member).cast("string").alias("member"), F.lit(at).cast("timestamp_ntz").alias("consumed_at"),
                              F.shiftright("staging_id", ID_RANGE_BITS).alias("id_range"),
                              F.lit(batch_id).alias("batch_id"))
        (ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("id_range", "batch_id").parquet(self.path(f"{feed}_consumed")))

    def feed_state(self, feed: str, base: DataFrame) -> DataFrame:
        """``base`` with every staging id some batch consumed flagged processed.

        Where the batch recorded its time, that becomes the rows' load time.
        Rows the source already marks processed (or leaves NULL) pass through;
        only its pending rows meet the record of consumed ids, by a left join on
        staging id. Of the record, only the id ranges between the least and the
        greatest pending id are read, however much was ever consumed. They are merged in,
        not broadcast, as load after load would send ever more of them through the driver.
        """
        if not self._exists(self.path(f"{feed}_consumed")):
            return base
        waiting = F.col("processed") == F.lit(False)
        ranges = base.where(waiting).select(F.shiftright("staging_id", ID_RANGE_BITS).alias("id_range"))
        near = F.col("id_range").between(ranges.agg(F.min("id_range")).scalar(),
                                         ranges.agg(F.max("id_range")).scalar())
        done = (self.batches(f"{feed}_consumed").where(near).groupBy("staging_id")
                .agg(F.max("consumed_at").alias("_at")).withColumn("_done", F.lit(True))
                .hint("merge"))
        settled = base.where(~waiting | F.col("processed").isNull())
        flagged = (base.where(waiting).join(done, "staging_id", "left")
                   .withColumn("processed", F.coalesce(F.col("_done"), F.lit(False)))
                   .withColumn("loaded_at", F.coalesce("_at", "loaded_at"))
                   .select(*base.columns))
        return settled.unionByName(flagged)

    def not_superseded(self, feed: str, rows: DataFrame, member: Column) -> DataFrame:
        """``rows`` without those of members of whom a record staged later was consumed before.

        Of the record of consumed ids, only ranges from the least id of ``rows`` on are read.
        """
        if not self._exists(self.path(f"{feed}_consumed")):
            return rows
        least = rows.agg(F.min(F.shiftright("staging_id", ID_RANGE_BITS))).scalar()
        merged = (self.batches(f"{feed}_consumed").where(F.col("id_range") >= least)
                  .groupBy(F.col("member").alias("_member")).agg(F.max("staging_id").alias("_merged")))
        newer = (member.cast("string") == F.col("_member")) & (F.col("staging_id") < F.col("_merged"))
        return rows.join(merged, newer, "left_anti")

    # ------------------------------------------------------------ run log

    def run_events(self) -> DataFrame:
        if not self._exists(self.path(RUN_LOG)):
            return self.spark.createDataFrame([], RUN_EVENTS)
        return self.spark.read.schema(RUN_EVENTS).parquet(self.path(RUN_LOG))

    def completed_batch(self, batch_id: str, process: str | None = None) -> bool:
        """Whether the run log shows a successful run for ``batch_id`` (of ``process``)."""
        done = (F.col("batch_id") == batch_id) & (F.col("status") == SUCCEEDED)
        if process is not None:
            done = done & (F.col("process") == process)
        return not self.run_events().where(done).isEmpty()

    def log(self, *events: dict) -> None:
        event_rows(self.spark, list(events)).write.mode("append").parquet(self.path(RUN_LOG))

    def next_run(self) -> int:
        if self._last_run is None:
            self._last_run = self.run_events().agg(F.max("run_id")).first()[0] or 0
        self._last_run += 1
        return self._last_run

    def start_run(self, process: str, batch_id: str, at: datetime) -> "Run":
        """Open a run of ``process`` with a start event and return its handle."""
        run = Run(self, self.next_run(), process, batch_id, self.spark.sparkContext.sparkUser())
        run.event(STARTED, at)
        return run


class LoadedTables:
    """The tables under ``root`` as the loads into ``warehouse`` have left them.

    Pass it to any report in place of a folder: the sales fact has the loaded
    lines too, repaired if it was, dimensions are the merged ones, staging feeds show what was
    consumed, and the run log is the warehouse's own.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: str):
        self.spark, self.root, self.warehouse = spark, root, Warehouse(spark, warehouse)

    def table(self, name: str) -> DataFrame:
        if name == RUN_LOG:
            return self.warehouse.run_events()
        given = read_table(self.spark, self.root, name)
        if name == FACT_TABLE:
            return self.warehouse.whole_fact(given)
        if name.endswith("_feed"):
            return self.warehouse.feed_state(name, self.warehouse.staged(name, given))
        return self.warehouse.current(name, TABLES[name], given)


class Run:
    """One logged run: a start event, then exactly one success or error event."""

    def __init__(self, warehouse: Warehouse, run_id: int, process: str, batch_id: str,
                 user: str):
        self.warehouse, self.run_id = warehouse, run_id
        self.process, self.batch_id, self.user = process, batch_id, user

    def event(self, status: str, at: datetime, **counts) -> None:
        """Append one event; its id is the microsecond it was logged (one writer)."""
        event_id = time.time_ns() // 1000
        self.warehouse.log(make_event(event_id, self.run_id, self.process, status, at,
                                      self.batch_id, self.user, **counts))

    def succeed(self, at: datetime, processed: int, inserted: int, updated: int) -> None:
        self.event(SUCCEEDED, at, processed=processed, inserted=inserted, updated=updated)

    def fail(self, at: datetime, error: BaseException) -> None:
        self.event(FAILED, at, error=f"{type(error).__name__}: {error}")
