"""Load jobs: dimension merges, sales intake and the full warehouse load.

Each job reads the source tables under ``root`` and writes into a warehouse
folder (``warehouse``, or a fresh folder under the session's shared storage).
Written state is read back before it is returned, so the caller sees exactly
what was stored and the plan's lineage stops at the files.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.operators import erasure, repair, scd
from tendero.operators import sales as intake
from tendero.operators.calendar import session_calendar
from tendero.operators.runlog import SUCCEEDED
from tendero.operators.runlog import etl_run_durations as fold_durations
from tendero.operators.runlog import run_log_fold as fold_runs
from tendero.plans.sales import repair_summary, sales_with_additions
from tendero.schemas import POS_FEED, TABLES
from tendero.session import checkpoint_dir, new_run_dir
from tendero.sources.tables import lookup_table, read_table
from tendero.sources.warehouse import FACT_TABLE, PINS, QUARANTINE, Run, Warehouse

# Business time of the shipped warehouse snapshot's pending load: noon on the
# last day of pending till lines.
LOAD_AS_OF = datetime(2025, 1, 15, 12, 0, 0)
FIRST_LOAD_DAY = date(2021, 6, 1)
LANDED = "pos_staging"

PRODUCT_COLUMNS = ("product_key", "product_id", "sku", "name", "category", "subcategory",
                   "brand", "sale_price", "cost_price", "list_margin_pct", "status",
                   "valid_from", "valid_to", "is_current", "version")
CUSTOMER_COLUMNS = ("customer_key", "customer_id", "full_name", "email", "segment", "city",
                    "valid_from", "valid_to", "is_current", "version")
STORE_COLUMNS = ("store_key", "store_id", "store_code", "store_name", "store_type", "city",
                 "province", "region", "country", "status", "valid_from", "valid_to",
                 "is_current", "version")

EMPLOYEE_COLUMNS = ("employee_key", "employee_id", "employee_number", "full_name", "job_title",
                    "department", "store_id", "hired_on", "terminated_on", "status",
                    "valid_from", "valid_to", "is_current", "version")

ERASURES = "customer_erasures"
ERASURES_SCHEMA = "request_id BIGINT, customer_id BIGINT, erased_at TIMESTAMP_NTZ"
ERASED_COLUMNS = ("customer_key", "customer_id", "document_number", "full_name", "first_name", "middle_name",
                  "first_surname", "second_surname", "email", "phone", "birth_date", "segment", "city",
                  "valid_from", "valid_to", "is_current", "version")

# Process names used in the run log.
PROCESS = {"products": "carga_productos", "customers": "carga_clientes",
           "stores": "carga_tiendas", "employees": "carga_empleados",
           "sales": "carga_ventas", "full": "carga_completa"}


def sales_batch_id(as_of: datetime) -> str:
    return f"ETL_{as_of:%Y%m%d_%H%M%S}"


def full_batch_id(as_of: datetime) -> str:
    return f"ETL_COMPLETO_{as_of:%Y%m%d_%H%M%S}"


def _warehouse(spark: SparkSession, warehouse: str | None, label: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, label))


def _source(spark: SparkSession, root: str, wh: Warehouse, name: str) -> DataFrame:
    """The warehouse's current snapshot of a table, else the table under ``root``."""
    return wh.current(name, TABLES[name], read_table(spark, root, name))


def _feed(spark: SparkSession, root: str, wh: Warehouse, name: str) -> DataFrame:
    """A staging feed under ``root`` with the rows this warehouse consumed flagged."""
    return wh.feed_state(name, wh.staged(name, read_table(spark, root, name)))


@dataclass
class StepCounts:
    step: str
    rows_processed: int
    rows_inserted: int
    rows_updated: int


# ---------------------------------------------------------------- dimensions

def _run_logged(wh: Warehouse, process: str, batch_id: str, body) -> StepCounts:
    run: Run = wh.start_run(process, batch_id, datetime.now())
    try:
        counts = body()
    except Exception as error:
        run.fail(datetime.now(), error)
        raise
    run.succeed(datetime.now(), counts.rows_processed, counts.rows_inserted,
                counts.rows_updated)
    return counts


def _merge_dimension(wh: Warehouse, feed: DataFrame, merge: Callable[[DataFrame], scd.MergeResult],
                     table: str, feed_table: str, step: str, batch_id: str,
                     member: Column | None = None) -> StepCounts:
    """Write what the merge changes, quarantine records that lack a required value, then
    record all pending staging rows as consumed.

    Where the order of staging decides which record of a ``member`` holds, one that arrives
    after a later record was merged changes nothing.
    """
    waiting = intake.pending(feed)
    result = merge(waiting if member is None else wh.not_superseded(feed_table, waiting, member))
    rejected = waiting.withColumn("reason", scd.missing_value(feed_table)).where("reason IS NOT NULL")
    wh.write_batch(rejected.drop("batch_id"), f"{feed_table}_quarantine", batch_id)
    processed = waiting.count()
    actions = {r["action"]: r["count"] for r in result.changes.groupBy("action").count().collect()}
    inserted = actions.get("insert", 0) + actions.get("close", 0)
    updated = actions.get("close", 0) + actions.get("overwrite", 0)
    if inserted or updated or wh.current_path(table) is None:
        wh.write_changes(result.written, table, result.dim)
    # Named apart from the batch: a second merge under its id must not replace the ids of the first.
    wh.mark_consumed(feed_table, waiting, f"{batch_id}_{uuid.uuid4().hex[:12]}", member=member)
    return StepCounts(step, processed, inserted, updated)


def load_products(wh: Warehouse, dim: DataFrame, feed: DataFrame, batch_id: str,
                  loaded_at: datetime | None = None) -> StepCounts:
    return _run_logged(wh, PROCESS["products"], batch_id, lambda: _merge_dimension(
        wh, feed, lambda records: scd.merge_products(dim, records, loaded_at),
        "product_versions", "product_feed", "products", batch_id))


def load_customers(wh: Warehouse, dim: DataFrame, feed: DataFrame, batch_id: str,
                   as_of: datetime) -> StepCounts:
    return _run_logged(wh, PROCESS["customers"], batch_id,
                       lambda: merge_customer_records(wh, dim, feed, batch_id, as_of))


def merge_customer_records(wh: Warehouse, dim: DataFrame, feed: DataFrame, batch_id: str,
                           as_of: datetime) -> StepCounts:
    """The customer load without its entries in the run log."""
    return _merge_dimension(
        wh, feed, lambda records: scd.merge_customers(dim, records, as_of),
        "customer_versions", "customer_feed", "customers", batch_id, F.col("customer_id"))


def load_stores(wh: Warehouse, dim: DataFrame, feed: DataFrame, batch_id: str,
                as_of: datetime) -> StepCounts:
    return _run_logged(wh, PROCESS["stores"], batch_id, lambda: _merge_dimension(
        wh, feed, lambda records: scd.merge_stores(dim, records, as_of),
        "store_versions", "store_feed", "stores", batch_id, scd.normalized_code("store_code")))


def load_employees(wh: Warehouse, dim: DataFrame, feed: DataFrame, batch_id: str,
                   loaded_at: datetime | None = None) -> StepCounts:
    return _run_logged(wh, PROCESS["employees"], batch_id, lambda: _merge_dimension(
        wh, feed, lambda records: scd.merge_employees(dim, records, loaded_at),
        "employee_versions", "employee_feed", "employees", batch_id))


def product_scd2_load(spark: SparkSession, root: str, warehouse: str | None = None,
                      as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Merge pending ERP product records into the product dimension (type 2)."""
    wh = _warehouse(spark, warehouse, "product_scd2_load")
    dim = _source(spark, root, wh, "product_versions")
    load_products(wh, dim, _feed(spark, root, wh, "product_feed"), sales_batch_id(as_of),
                  as_of)
    return wh.current("product_versions").select(*PRODUCT_COLUMNS)


def customer_scd2_load(spark: SparkSession, root: str, warehouse: str | None = None,
                       as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Merge pending CRM customer records, effective on the load date (type 2)."""
    wh = _warehouse(spark, warehouse, "customer_scd2_load")
    dim = _source(spark, root, wh, "customer_versions")
    load_customers(wh, dim, _feed(spark, root, wh, "customer_feed"), sales_batch_id(as_of),
                   as_of)
    return wh.current("customer_versions").select(*CUSTOMER_COLUMNS)


def store_scd2_load(spark: SparkSession, root: str, warehouse: str | None = None,
                    as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Merge pending store register records, effective on the load date (type 2)."""
    wh = _warehouse(spark, warehouse, "store_scd2_load")
    dim = _source(spark, root, wh, "store_versions")
    load_stores(wh, dim, _feed(spark, root, wh, "store_feed"), sales_batch_id(as_of), as_of)
    return wh.current("store_versions").select(*STORE_COLUMNS)


def employee_scd2_load(spark: SparkSession, root: str, warehouse: str | None = None,
                       as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Merge pending HR records, effective on the day of each change (type 2)."""
    wh = _warehouse(spark, warehouse, "employee_scd2_load")
    dim = _source(spark, root, wh, "employee_versions")
    load_employees(wh, dim, _feed(spark, root, wh, "employee_feed"), sales_batch_id(as_of), as_of)
    return wh.current("employee_versions").select(*EMPLOYEE_COLUMNS)


def detect_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each pending staged SKU labelled new, changed or unchanged."""
    return scd.detect_product_changes(read_table(spark, root, "product_versions"),
                                      read_table(spark, root, "product_feed"))


def scd1_untracked_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Brand and supplier corrected in place on every version of staged products."""
    fixed = scd.scd1_product_overwrite(read_table(spark, root, "product_versions"),
                                       read_table(spark, root, "product_feed"))
    return fixed.select("product_key", "sku", "brand", "supplier").orderBy("product_key")


def product_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Product history rebuilt by applying staged batches in order."""
    dim = scd.replay_product_batches(read_table(spark, root, "product_versions"),
                                     read_table(spark, root, "product_feed"))
    return dim.select("product_key", "product_id", "sku", "name", "category", "sale_price",
                      "status", "valid_from", "valid_to", "is_current", "version")


def initial_product_load(spark: SparkSession, root: str,
                         valid_from: date = FIRST_LOAD_DAY) -> DataFrame:
    """First load of an empty product dimension from the ERP records."""
    return scd.initial_product_load(read_table(spark, root, "product_feed"), valid_from)


def initial_store_load(spark: SparkSession, root: str,
                       valid_from: date = FIRST_LOAD_DAY) -> DataFrame:
    """First load of an empty store dimension from the store register."""
    return scd.initial_store_load(read_table(spark, root, "store_feed"), valid_from)


# ---------------------------------------------------------------- sales intake

def validate_sales(spark: SparkSession, root: str, warehouse: str | None = None,
                   as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Pending till lines labelled valid or rejected; rejects go to quarantine."""
    wh = _warehouse(spark, warehouse, "validate_sales")
    checked = intake.validate_sales(read_table(spark, root, "pos_feed"))
    _, rejected = intake.split_valid(checked)
    wh.write_batch(rejected.drop("batch_id").withColumnRenamed("status", "outcome"),
                   QUARANTINE, sales_batch_id(as_of))
    return checked.select("staging_id", "status", "reason")


def _valid_lines(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = intake.split_valid(intake.validate_sales(read_table(spark, root, "pos_feed")))
    return valid


def current_dimensions(spark: SparkSession, root: str, wh: Warehouse | None = None):
    names = ("product_versions", "store_versions", "customer_versions", "employee_versions")
    if wh is None:
        return [read_table(spark, root, n) for n in names]
    return [_source(spark, root, wh, n) for n in names]


def resolve_sales_keys(spark: SparkSession, root: str) -> DataFrame:
    """Date key and current surrogate keys of each valid pending till line."""
    resolved = intake.resolve_sales_keys(_valid_lines(spark, root), *current_dimensions(spark, root))
    return resolved.select("staging_id", "date_key", "product_key", "store_key",
                           "customer_key", "employee_key")


def derive_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    """Cost and margin of each valid pending till line at the fixed cost ratio."""
    measured = intake.derive_sales_measures(_valid_lines(spark, root))
    return measured.select("staging_id", "cost", "margin", "discount", "tax", "total")


def line_margin_pct(spark: SparkSession, root: str) -> DataFrame:
    """Margin as a percentage of the line total for every loaded sale line."""
    return intake.line_margin_pct(read_table(spark, root, "ticket_facts"))


def stage_raw_sales(spark: SparkSession, root: str, warehouse: str | None = None,
                    as_of: datetime = LOAD_AS_OF, batch_id: str | None = None,
                    landing: str | None = None) -> DataFrame:
    """Land raw till lines in the staging table with defaults for omitted values.

    Each landing is appended as a ``landing`` partition with a name of its own.
    To retry a landing, pass the name it had: only then are its rows replaced.
    """
    wh = _warehouse(spark, warehouse, "stage_raw_sales")
    batch = batch_id or f"STG_{as_of:%Y%m%d_%H}"
    staged = intake.stage_raw_sales(read_table(spark, root, "pos_feed"), as_of, batch)
    _land(wh, staged, F.lit(landing or f"{batch}_{uuid.uuid4().hex[:12]}"))
    return staged


def _land(wh: Warehouse, staged: DataFrame, landing: Column) -> None:
    """Append staged rows as partitions named by ``landing``; only the same landings are replaced."""
    (staged.withColumn("landing", landing)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing").parquet(wh.path(LANDED)))


def build_fact_rows(pinned: DataFrame, products: DataFrame, stores: DataFrame,
                    customers: DataFrame, employees: DataFrame,
                    batch_id: str | Column | None, as_of: datetime | None) -> tuple[DataFrame, DataFrame]:
    """(fact rows, rejected rows with reason) for a pinned set of staged lines."""
    checked = intake.validate_sales(pinned)
    valid, rejected = intake.split_valid(checked)
    resolved = intake.resolve_sales_keys(valid, products, stores, customers, employees)
    facts = intake.to_fact_rows(intake.derive_sales_measures(resolved), batch_id, as_of)
    return facts, rejected.drop("status")


def load_sales(wh: Warehouse, staged: DataFrame, dims: list[DataFrame], batch_id: str,
               as_of: datetime) -> StepCounts:
    """Pin the pending lines, load them, quarantine rejects, flag staging processed.

    The pinned set is written under the batch id first; a retry of the batch
    reuses it, rewrites its own fact and quarantine partitions and so never
    loads a line twice. A batch that already loaded changes nothing; it is refused while
    other lines wait, as it would leave them out.
    """
    def counts(pinned: DataFrame) -> StepCounts:
        total, rejects = pinned.count(), wh.read_batch(QUARANTINE, batch_id).count()
        return StepCounts("sales", total, total - rejects, rejects)

    def body() -> StepCounts:
        pinned = wh.read_batch(PINS, batch_id)
        retried = not pinned.isEmpty()
        if retried and wh.completed_batch(batch_id, PROCESS["sales"]):
            if not intake.pending(staged).join(pinned, "staging_id", "left_anti").isEmpty():
                raise ValueError(f"batch {batch_id} already loaded; use a new batch id for the new lines")
            return counts(pinned)
        if not retried:
            waiting = intake.pending(staged)
            if waiting.isEmpty():
                return StepCounts("sales", 0, 0, 0)
            wh.write_batch(waiting.drop("batch_id"), PINS, batch_id)
            pinned = wh.read_batch(PINS, batch_id)
        facts, rejected = build_fact_rows(pinned, *dims, batch_id, as_of)
        if retried:  # a repair since then may have taken the batch's lines in
            repaired = wh.base_facts(facts.limit(0)).where(F.col("batch_id") == batch_id)
            facts = facts.join(repaired, "sales_key", "left_anti")
        wh.write_batch(rejected.drop("batch_id"), QUARANTINE, batch_id)
        wh.append_facts(facts)
        wh.mark_consumed("pos_feed", pinned, batch_id, as_of)
        return counts(pinned)

    return _run_logged(wh, PROCESS["sales"], batch_id, body)


def incremental_sales_load(spark: SparkSession, root: str, warehouse: str | None = None,
                           as_of: datetime = LOAD_AS_OF,
                           batch_id: str | None = None) -> DataFrame:
    """Load all pending till lines into the sales fact; returns the appended rows."""
    wh = _warehouse(spark, warehouse, "incremental_sales_load")
    batch = batch_id or sales_batch_id(as_of)
    staged = _feed(spark, root, wh, "pos_feed")
    load_sales(wh, staged, current_dimensions(spark, root, wh), batch, as_of)
    return wh.batch_facts(batch)


def consume_staging(spark: SparkSession, root: str, warehouse: str | None = None,
                    as_of: datetime = LOAD_AS_OF, batch_id: str | None = None) -> DataFrame:
    """The till staging table as a sales load leaves it: taken lines are processed, with a new load time."""
    wh = _warehouse(spark, warehouse, "consume_staging")
    load_sales(wh, _feed(spark, root, wh, "pos_feed"), current_dimensions(spark, root, wh),
               batch_id or sales_batch_id(as_of), as_of)
    return _feed(spark, root, wh, "pos_feed").select("staging_id", "loaded_at", "processed")


def catch_up_sales_loads(spark: SparkSession, root: str, warehouse: str | None = None,
                         as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Load till lines that landed over several days, one sales load per landing day.

    Every landing is kept in staging. The loads run in day order, each with a batch id,
    pins, log entries and consumed rows of its own, into the lasting fact. After a stop, days
    that were done find nothing pending and the day that was cut short repeats its pinned
    lines. Returns, per landing day, its lines, what its loads added, and the whole fact as
    they left it.
    """
    wh = _warehouse(spark, warehouse, "catch_up_sales_loads")
    staged = intake.stage_raw_sales(read_table(spark, root, "pos_feed"), as_of, sales_batch_id(as_of))
    day = F.date_format("loaded_at", "yyyyMMdd")
    _land(wh, staged, F.concat(F.lit("LANDING_"), day))
    landings = (spark.read.schema(f"{POS_FEED}, landing STRING").parquet(wh.path(LANDED))
                .where(F.col("landing").startswith("LANDING_")))
    landed = landings.groupBy("landing").agg(F.count("*").alias("landed"),
                                             F.min(F.to_date("loaded_at")).alias("landing_date")).collect()
    done = {r[0] for r in wh.run_events().where(F.col("batch_id").startswith("LANDING_"))
            .where(F.col("status") == SUCCEEDED).select("batch_id").distinct().collect()}
    dims = current_dimensions(spark, root, wh)
    for name in sorted(row.landing for row in landed):
        lines = wh.feed_state("pos_feed", landings.where(F.col("landing") == name).drop("landing"))
        attempt = next(n for n in itertools.count(1) if f"{name}_{n}" not in done)
        load_sales(wh, lines, dims, f"{name}_{attempt}", as_of)

    of_landing = F.substring_index("batch_id", "_", 2).alias("landing")
    is_landing = F.col("batch_id").startswith("LANDING_")
    fact = wh.whole_fact(read_table(spark, root, "ticket_facts"))
    loaded = fact.where(is_landing).groupBy(of_landing).agg(
        F.count("*").alias("loaded"), F.sum("total").alias("sales"))
    rejected = wh.batches(QUARANTINE).where(is_landing).groupBy(of_landing).agg(F.count("*").alias("rejected"))
    days = lookup_table(spark, [(r.landing, r.landing_date, r.landed) for r in landed],
                        "landing STRING, landing_date DATE, landed BIGINT")
    whole = fact.agg(F.count("*").alias("lines"), F.coalesce(F.sum("total"), F.lit(0)).alias("sales"))
    later = Window.orderBy("landing_date").rowsBetween(1, Window.unboundedFollowing)  # one row per landing day
    return (days.join(loaded, "landing", "left").join(rejected, "landing", "left")
            .fillna(0, ["loaded", "rejected"])
            .select("landing_date", "landed", "loaded", "rejected",
                    (whole.select("lines").scalar() - F.coalesce(F.sum("loaded").over(later), F.lit(0)))
                    .alias("fact_lines"),
                    (whole.select("sales").scalar() - F.coalesce(F.sum("sales").over(later), F.lit(0)))
                    .cast("decimal(28,2)").alias("fact_sales")))


def repair_fact(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Repair the warehouse's whole fact in place; returns its lines, each with whether a key ``moved``."""
    before = wh.whole_fact(read_table(spark, root, "ticket_facts"))
    wh.replace_facts(repair.repaired_facts(before, *current_dimensions(spark, root, wh)))
    return wh.current(FACT_TABLE, f"{TABLES[FACT_TABLE]}, moved BOOLEAN").drop("month_key")


def repair_sales_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The sales fact with keys valid on the sale date and without resent copies, as a new snapshot.

    Loaded lines are repaired too. Reports over the warehouse read the repaired fact, and
    later loads append to it.
    """
    wh = _warehouse(spark, warehouse, "repair_sales_fact")
    return repair_fact(spark, root, wh).drop("moved")


def repaired_warehouse_report(spark: SparkSession, root: str, warehouse: str | None = None,
                              as_of: datetime = LOAD_AS_OF, batch_id: str | None = None) -> DataFrame:
    """Load pending till lines, repair the whole fact, and report its monthly sales with what the repair changed."""
    wh = _warehouse(spark, warehouse, "repaired_warehouse_report")
    incremental_sales_load(spark, root, wh.root, as_of, batch_id)
    before = wh.whole_fact(read_table(spark, root, "ticket_facts"))
    return repair_summary(before, repair_fact(spark, root, wh), session_calendar(spark))


def nightly_load_report(spark: SparkSession, root: str, warehouse: str | None = None,
                        as_of: datetime = LOAD_AS_OF, batch_id: str | None = None) -> DataFrame:
    """Run the full load, then report monthly sales with what this load added to each month.

    The report covers the given sales and every line that the warehouse has loaded.
    """
    wh = _warehouse(spark, warehouse, "nightly_load_report")
    batch = batch_id or full_batch_id(as_of)
    full_warehouse_load(spark, root, wh.root, as_of, batch)
    return sales_with_additions(wh.base_facts(read_table(spark, root, "ticket_facts")), wh.loaded_facts(),
                                batch, session_calendar(spark))


def full_warehouse_load(spark: SparkSession, root: str, warehouse: str | None = None,
                        as_of: datetime = LOAD_AS_OF,
                        batch_id: str | None = None) -> DataFrame:
    """Products, customers, stores, then sales, each logged; stop at the first failure.

    A batch id the run log shows as completed is refused, because its
    partitions would otherwise be overwritten by a second, different load. A
    failed load may be retried with its batch id: finished steps find nothing
    pending and the sales step reuses its pinned lines.
    """
    wh = _warehouse(spark, warehouse, "full_warehouse_load")
    batch = batch_id or full_batch_id(as_of)
    if wh.completed_batch(batch, PROCESS["full"]):
        raise ValueError(f"batch {batch} already completed; use a new batch id")
    steps: list[StepCounts] = []

    def body() -> StepCounts:
        steps.append(load_products(wh, _source(spark, root, wh, "product_versions"),
                                   _feed(spark, root, wh, "product_feed"), batch, as_of))
        steps.append(load_customers(wh, _source(spark, root, wh, "customer_versions"),
                                    _feed(spark, root, wh, "customer_feed"), batch, as_of))
        steps.append(load_stores(wh, _source(spark, root, wh, "store_versions"),
                                 _feed(spark, root, wh, "store_feed"), batch, as_of))
        steps.append(load_sales(wh, _feed(spark, root, wh, "pos_feed"),
                                current_dimensions(spark, root, wh), batch, as_of))
        return StepCounts("full", sum(s.rows_processed for s in steps),
                          sum(s.rows_inserted for s in steps),
                          sum(s.rows_updated for s in steps))

    _run_logged(wh, PROCESS["full"], batch, body)
    return spark.createDataFrame(
        [(s.step, s.rows_processed, s.rows_inserted, s.rows_updated) for s in steps],
        "step STRING, rows_processed BIGINT, rows_inserted BIGINT, rows_updated BIGINT")


# ---------------------------------------------------------------- erasure

def erase_customers(spark: SparkSession, root: str, warehouse: str | None = None,
                    as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Erase the personal data of customers who asked for it; returns the customer history.

    History, staged records and contact details are written anew, and later loads read the
    staged records from there, so old ones bring nothing back. Each request is carried out and
    recorded once, so what a customer gives after it stays.
    """
    wh = _warehouse(spark, warehouse, "erase_customers")
    checkpoint_dir(spark)
    customers = _source(spark, root, wh, "customer_versions")
    new = (erasure.requested_erasures(read_table(spark, root, "erasure_requests"), customers)
           .join(wh.read_parts(ERASURES, ERASURES_SCHEMA), ["request_id", "customer_id"], "left_anti")
           .withColumn("erased_at", F.lit(as_of).cast("timestamp_ntz")).checkpoint())
    # The history comes last, as it tells a repeated run which customers a document names.
    for name, rows in (("customer_feed", wh.staged("customer_feed", read_table(spark, root, "customer_feed"))),
                       ("customer_contacts", _source(spark, root, wh, "customer_contacts")),
                       ("customer_versions", customers)):
        wh.write_snapshot(erasure.without_personal_data(rows, new), name)
    new.write.mode("append").parquet(wh.path(ERASURES))
    return wh.current("customer_versions", TABLES["customer_versions"]).select(*ERASED_COLUMNS)


# ---------------------------------------------------------------- run log

def run_log_fold(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged load run."""
    return fold_runs(read_table(spark, root, "run_events"))


def etl_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Run outcomes and durations per load process."""
    return fold_durations(fold_runs(read_table(spark, root, "run_events")))
