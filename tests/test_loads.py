"""Load jobs: invariants, retries, logging and the batch replay."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendero.jobs import loads
from tendero.operators import scd
from tendero.operators.quality import duplicate_ticket_lines, scd_history_check
from tendero.operators.repair import repaired_facts
from tendero.operators.sales import derive_sales_measures
from tendero.schemas import PRODUCT_FEED, TABLES
from tendero.sources.tables import read_table
from tendero.sources.warehouse import QUARANTINE, Warehouse

from .duck import diff_rows


def _pending_count(spark, root):
    return read_table(spark, root, "pos_feed").where(F.col("processed") == F.lit(False)).count()


def test_incremental_load_accounts_for_every_pending_line(spark, small_root, scratch_dir):
    facts = loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    rejected = wh.read_batch(QUARANTINE, "ETL_20250115_120000")
    assert facts.count() + rejected.count() == _pending_count(spark, small_root)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    staged = wh.feed_state("pos_feed", read_table(spark, small_root, "pos_feed"))
    assert staged.count() == read_table(spark, small_root, "pos_feed").count()
    pinned = facts.select(F.col("sales_key").alias("staging_id")).union(
        rejected.select("staging_id"))
    assert staged.join(pinned, "staging_id").where(~F.col("processed")).count() == 0


def test_incremental_load_retry_replaces_its_own_output(spark, small_root, scratch_dir):
    first = loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir)
    expected = sorted(tuple(r) for r in first.collect())
    wh = Warehouse(spark, scratch_dir)
    pinned = wh.read_batch("pos_pins", "ETL_20250115_120000").drop("batch_id")
    loads.load_sales(wh, read_table(spark, small_root, "pos_feed"),
                     loads.current_dimensions(spark, small_root), "ETL_20250115_120000",
                     loads.LOAD_AS_OF)
    again = wh.loaded_facts()
    assert sorted(tuple(r) for r in again.collect()) == expected
    assert again.select("sales_key").distinct().count() == again.count()
    assert pinned.count() == _pending_count(spark, small_root)


def test_second_run_on_the_same_warehouse_finds_nothing_pending(spark, small_root, scratch_dir):
    loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir)
    second = loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir,
                                          batch_id="ETL_20250115_130000")
    assert second.count() == 0


def test_full_load_logs_each_step_and_refuses_a_completed_batch(spark, small_root, scratch_dir):
    steps = {r["step"]: r for r in
             loads.full_warehouse_load(spark, small_root, warehouse=scratch_dir).collect()}
    assert list(steps) == ["products", "customers", "stores", "sales"]
    assert steps["sales"]["rows_processed"] == _pending_count(spark, small_root)
    assert (steps["sales"]["rows_inserted"] + steps["sales"]["rows_updated"]
            == steps["sales"]["rows_processed"])
    events = Warehouse(spark, scratch_dir).run_events()
    per_process = {(r["process"], r["status"]) for r in events.collect()}
    for process in ("carga_productos", "carga_clientes", "carga_tiendas", "carga_ventas",
                    "carga_completa"):
        assert (process, "INICIO") in per_process and (process, "EXITOSO") in per_process
    with pytest.raises(ValueError):
        loads.full_warehouse_load(spark, small_root, warehouse=scratch_dir)


def test_full_load_resolves_members_created_in_the_same_run(spark, small_root, scratch_dir):
    loads.full_warehouse_load(spark, small_root, warehouse=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    facts = wh.loaded_facts()
    stores = wh.current("store_versions", TABLES["store_versions"])
    new_stores = stores.where(F.col("valid_from") == F.lit(date(2025, 1, 15)))
    current = stores.where(F.col("is_current")).select("store_id", "store_key")
    staged = read_table(spark, small_root, "pos_feed").select("staging_id", "store_id")
    resolved = (facts.select(F.col("sales_key").alias("staging_id"), "store_key")
                .join(staged, "staging_id").join(current, "store_id", "left"))
    mismatched = resolved.where(~facts["store_key"].eqNullSafe(
        F.coalesce(current["store_key"], F.lit(-1))))
    assert mismatched.count() == 0
    assert new_stores.count() > 0


def test_full_load_stops_at_the_first_failing_step(spark, small_root, scratch_dir, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("customer system unreachable")

    monkeypatch.setattr(scd, "merge_customers", broken)
    with pytest.raises(RuntimeError):
        loads.full_warehouse_load(spark, small_root, warehouse=scratch_dir)
    events = [(r["process"], r["status"]) for r in
              Warehouse(spark, scratch_dir).run_events().collect()]
    assert ("carga_productos", "EXITOSO") in events
    assert ("carga_clientes", "ERROR") in events
    assert ("carga_completa", "ERROR") in events
    assert not any(p in ("carga_tiendas", "carga_ventas") for p, _ in events)


def test_product_merge_rerun_inserts_and_closes_nothing(spark, root):
    dim = read_table(spark, root, "product_versions")
    feed = read_table(spark, root, "product_feed")
    first = scd.merge_products(dim, feed)
    again = scd.merge_products(first.dim.checkpoint(), feed)
    assert again.changes.where(F.col("action").isin("insert", "close", "overwrite")).count() == 0


def test_product_merge_adds_no_history_violations(spark, root):
    dims = {n: read_table(spark, root, n) for n in
            ("product_versions", "customer_versions", "store_versions", "employee_versions")}
    before = {tuple(r) for r in scd_history_check(dims).collect()}
    dims["product_versions"] = scd.merge_products(
        dims["product_versions"], read_table(spark, root, "product_feed")).dim
    after = {tuple(r) for r in scd_history_check(dims).collect()}
    assert after <= before


def _feed_rows(spark, rows):
    """Staged ERP rows made up for the test: (staging_id, sku, name, price, updated_at, batch)."""
    full = [(sid, 100 + sid, sku, name, None, "Hogar", "Cocina", "Marca", None, None, None,
             None, Decimal(str(price)), "Proveedor", "Activo", at, at, False, batch)
            for sid, sku, name, price, at, batch in rows]
    return spark.createDataFrame(full, PRODUCT_FEED)


def _dim_rows(spark):
    """Two current product versions made up for the test."""
    dim = spark.createDataFrame([], TABLES["product_versions"])
    def version(key, sku, name, price):
        return (key, key, sku, name, None, "Hogar", "Cocina", "Marca", None, None, None, None,
                None, None, Decimal(price), None, "Proveedor", "Activo", date(2024, 1, 1), None,
                True, 1, None, None)

    base = [version(1, "HOG-1", "Olla", "10.00"), version(2, "HOG-2", "Sartén", "20.00")]
    return spark.createDataFrame(base, dim.schema)


def test_replay_matches_one_merge_per_batch(spark):
    at = datetime
    feed = _feed_rows(spark, [
        (1, "hog-1 ", "Olla grande", 11.0, at(2024, 12, 1, 9), "B1"),
        (2, "HOG-1", "Olla grande", 12.0, at(2024, 12, 1, 10), "B2"),
        (3, "HOG-1", "Olla enorme", 13.0, at(2024, 12, 5, 10), "B3"),
        (4, "HOG-1", "Olla vieja", 9.0, at(2024, 11, 1, 10), "B4"),
        (5, "HOG-2", "Sartén", 20.0, at(2024, 12, 2, 10), "B1"),
        (6, "HOG-3", "Tetera", 7.5, at(2024, 12, 3, 10), "B2"),
        (7, "HOG-3", "Tetera azul", 7.5, at(2024, 12, 4, 10), None),
        (8, "HOG-4", "Jarra", 0.0, at(2024, 12, 4, 11), "B3"),
        (9, "HOG-4", "Jarra", 3.0, at(2024, 12, 4, 12), "B3"),
        (10, "HOG-4", "Jarra alta", 3.0, at(2024, 12, 4, 13), "B4"),
    ])
    dim = _dim_rows(spark)
    replayed = scd.replay_product_batches(dim, feed)
    expected = dim
    for batch in ("B1", "B2", "B3", "B4", None):
        part = feed.where(F.col("batch_id").eqNullSafe(F.lit(batch)))
        expected = scd.merge_products(expected, part).dim.checkpoint()
    cols = list(loads.PRODUCT_COLUMNS)
    got = [tuple(r) for r in replayed.select(*cols).collect()]
    want = [tuple(r) for r in expected.select(*cols).collect()]
    assert diff_rows(got, want) == []
    assert replayed.where(F.col("sku") == "HOG-1").count() == 3


def test_replay_of_one_batch_equals_a_merge(spark, small_root):
    dim = read_table(spark, small_root, "product_versions")
    feed = read_table(spark, small_root, "product_feed").withColumn("batch_id", F.lit("ONE"))
    cols = list(loads.PRODUCT_COLUMNS)
    got = [tuple(r) for r in scd.replay_product_batches(dim, feed).select(*cols).collect()]
    want = [tuple(r) for r in scd.merge_products(dim, feed).dim.select(*cols).collect()]
    assert diff_rows(got, want) == []


def test_employee_merge_versions_a_job_change(spark, small_root):
    from tendero.schemas import EMPLOYEE_FEED

    dim = read_table(spark, small_root, "employee_versions")
    current = dim.where(F.col("is_current") & (F.col("employee_id") > 0)).orderBy(
        "employee_id").first()
    top_id = dim.agg(F.max("employee_id")).first()[0]
    at = datetime(2025, 1, 15, 12)
    # Staged HR records made up for the test: one promotion, one resend, one new hire.
    feed = spark.createDataFrame([
        (1, current["employee_id"], current["employee_number"], current["full_name"],
         "Jefe de tienda", current["department"], current["store_id"], current["hired_on"],
         None, current["status"], at, None, False, "HR1"),
        (2, current["employee_id"], current["employee_number"], current["full_name"],
         "Jefe de tienda", current["department"], current["store_id"], current["hired_on"],
         None, current["status"], at, None, False, "HR1"),
        (3, top_id + 1, "E-NEW", "Ana Pérez", "Cajera", "Ventas", current["store_id"],
         date(2025, 1, 10), None, "Activo", at, None, False, "HR1"),
    ], EMPLOYEE_FEED)
    merged = scd.merge_employees(dim, feed).dim
    history = merged.where(F.col("employee_id") == current["employee_id"]).orderBy(
        "valid_from").collect()
    assert [r["is_current"] for r in history][-2:] == [False, True]
    assert history[-2]["valid_to"] == date(2025, 1, 14)
    assert history[-1]["job_title"] == "Jefe de tienda"
    assert history[-1]["version"] == history[-2]["version"] + 1
    hired = merged.where(F.col("employee_id") == top_id + 1).collect()
    assert len(hired) == 1 and hired[0]["version"] == 1
    assert merged.count() == dim.count() + 2


def test_failed_full_load_can_be_retried_with_its_batch(spark, small_root, scratch_dir,
                                                        monkeypatch):
    real = loads.load_sales

    def broken(*args, **kwargs):
        raise RuntimeError("till feed unreadable")

    monkeypatch.setattr(loads, "load_sales", broken)
    with pytest.raises(RuntimeError):
        loads.full_warehouse_load(spark, small_root, warehouse=scratch_dir)
    monkeypatch.setattr(loads, "load_sales", real)
    steps = {r["step"]: r for r in
             loads.full_warehouse_load(spark, small_root, warehouse=scratch_dir).collect()}
    assert steps["products"]["rows_processed"] == 0
    assert steps["sales"]["rows_processed"] == _pending_count(spark, small_root)


def test_staging_a_landing_twice_keeps_one_copy(spark, small_root, scratch_dir):
    first = loads.stage_raw_sales(spark, small_root, warehouse=scratch_dir, landing="monday")
    loads.stage_raw_sales(spark, small_root, warehouse=scratch_dir, landing="monday")
    loads.stage_raw_sales(spark, small_root, warehouse=scratch_dir, landing="tuesday",
                          as_of=datetime(2025, 1, 16, 9))
    landed = spark.read.parquet(f"{scratch_dir}/pos_staging")
    counts = {r["landing"]: r["count"] for r in landed.groupBy("landing").count().collect()}
    assert counts == {"monday": first.count(), "tuesday": first.count()}


def test_landings_of_one_hour_all_stay(spark, small_root, scratch_dir):
    first = loads.stage_raw_sales(spark, small_root, warehouse=scratch_dir)
    loads.stage_raw_sales(spark, small_root, warehouse=scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/pos_staging").count() == 2 * first.count()


def test_new_lines_are_not_lost_under_a_used_batch(spark, small_root, scratch_dir):
    warehouse, later = f"{scratch_dir}/wh", f"{scratch_dir}/later"
    first = loads.incremental_sales_load(spark, small_root, warehouse=warehouse).count()
    again = loads.incremental_sales_load(spark, small_root, warehouse=warehouse)
    assert again.count() == first
    for name in ("product_versions", "store_versions", "customer_versions", "employee_versions"):
        read_table(spark, small_root, name).write.parquet(f"{later}/{name}.parquet")
    lines = read_table(spark, small_root, "pos_feed")
    lines.withColumn("staging_id", F.col("staging_id") + 10**9).write.parquet(f"{later}/pos_feed.parquet")
    with pytest.raises(ValueError):
        loads.incremental_sales_load(spark, later, warehouse=warehouse)
    more = loads.incremental_sales_load(spark, later, warehouse=warehouse, batch_id="NEXT")
    assert more.count() == first


def test_nightly_report_counts_what_each_load_adds(spark, small_root, scratch_dir):
    first = loads.nightly_load_report(spark, small_root, warehouse=scratch_dir).collect()
    loaded = Warehouse(spark, scratch_dir).loaded_facts()
    dated = loaded.where(F.col("date_key").between(20200101, 20301231)).count()
    assert sum(r.added_lines for r in first) == dated > 0
    again = loads.nightly_load_report(spark, small_root, warehouse=scratch_dir, batch_id="N2").collect()
    assert [tuple(r)[:7] for r in again] == [tuple(r)[:7] for r in first]
    assert all(r.added_lines == 0 and r.added_sales == 0 for r in again)


def test_records_without_a_key_are_counted_rejected_and_consumed(spark, root, scratch_dir):
    feed = read_table(spark, root, "customer_feed")
    waiting = feed.where("NOT processed")
    keyless = waiting.where("customer_id IS NULL").count()
    steps = {r.step: r for r in loads.full_warehouse_load(spark, root, warehouse=scratch_dir).collect()}
    assert keyless > 0 and steps["customers"].rows_processed == waiting.count()
    wh = Warehouse(spark, scratch_dir)
    rejected = wh.batches("customer_feed_quarantine").collect()
    assert [r.reason for r in rejected] == ["missing_customer_id"] * keyless
    assert wh.feed_state("customer_feed", feed).where("NOT processed").count() == 0


def test_landings_go_on_after_a_stop(spark, small_root, scratch_dir, monkeypatch):
    whole = loads.catch_up_sales_loads(spark, small_root).collect()
    real = Warehouse.mark_consumed

    def power_cut(*args):
        raise RuntimeError("power cut")

    monkeypatch.setattr(Warehouse, "mark_consumed", power_cut)
    with pytest.raises(RuntimeError):
        loads.catch_up_sales_loads(spark, small_root, warehouse=scratch_dir)
    monkeypatch.setattr(Warehouse, "mark_consumed", real)
    for _ in range(2):
        again = loads.catch_up_sales_loads(spark, small_root, warehouse=scratch_dir)
        assert diff_rows(again.collect(), whole) == []


def test_repair_of_a_repaired_fact_changes_nothing(spark, small_root):
    dims = loads.current_dimensions(spark, small_root)
    once = loads.repair_sales_fact(spark, small_root)
    assert duplicate_ticket_lines(once).count() == 0
    assert diff_rows(repaired_facts(once, *dims).drop("moved").collect(), once.collect()) == []


def test_consumed_lines_get_the_load_time(spark, small_root, scratch_dir):
    before = {r.staging_id: r for r in read_table(spark, small_root, "pos_feed").collect()}
    for _ in range(2):
        after = loads.consume_staging(spark, small_root, warehouse=scratch_dir).collect()
        assert len(after) == len(before)
        for row in after:
            old = before[row.staging_id]
            taken = old.processed is False
            assert row.processed is (True if taken else old.processed)
            assert row.loaded_at == (loads.LOAD_AS_OF if taken else old.loaded_at)


def test_one_very_high_price_does_not_stop_a_load(spark):
    # Made-up lines: a barcode typed as a price, and an ordinary one.
    lines = spark.sql("""SELECT CAST(9999999999999999.99 AS DECIMAL(18,2)) AS unit_price,
                                CAST(3 AS DECIMAL(18,4)) AS quantity
                         UNION ALL SELECT 50000000000.00BD, 1BD UNION ALL SELECT 10.00BD, 2BD""")
    rows = {r.unit_price: (r.cost, r.margin) for r in derive_sales_measures(lines).collect()}
    assert [tuple(map(str, rows[p])) for p in sorted(rows)[:2]] == [
        ("14.00", "6.00"), ("35000000000.00", "15000000000.00")]


def test_product_merge_edge_cases(spark):
    at = datetime
    dim = _dim_rows(spark)
    feed = _feed_rows(spark, [
        (1, " hog-1", "Olla", 10.0, at(2024, 1, 1, 15), "B1"),
        (2, "HOG-2", "Sartén vieja", 20.0, at(2023, 12, 1, 9), "B1"),
        (3, "HOG-9", "Jarra", 4.0, at(2024, 12, 4, 11), "B1"),
    ]).withColumn("brand", F.when(F.col("staging_id") == 1, F.lit("Otra")).otherwise(
        F.col("brand")))
    rows = {r["product_key"]: r for r in scd.merge_products(dim, feed).dim.collect()}
    assert rows[1]["brand"] == "Marca" and rows[1]["is_current"]
    assert rows[2]["name"] == "Sartén" and rows[2]["valid_to"] is None
    assert rows[3]["sku"] == "HOG-9" and rows[3]["version"] == 1
    assert rows[3]["valid_from"] == date(2024, 12, 4) and len(rows) == 3

    same_day = _feed_rows(spark, [(4, "HOG-1", "Olla roja", 11.0, at(2024, 1, 1, 18), "B2")])
    rows = {r["product_key"]: r for r in scd.merge_products(dim, same_day).dim.collect()}
    assert len(rows) == 2 and rows[1]["name"] == "Olla roja" and rows[1]["version"] == 1

    to_null = _feed_rows(spark, [(5, "HOG-2", "Sartén", 20.0, at(2024, 3, 1, 8), "B3")]
                         ).withColumn("status", F.lit(None).cast("string"))
    rows = {r["product_key"]: r for r in scd.merge_products(dim, to_null).dim.collect()}
    assert rows[2]["valid_to"] == date(2024, 2, 29) and not rows[2]["is_current"]
    assert rows[3]["status"] is None and rows[3]["version"] == 2 and rows[3]["is_current"]


def test_validation_names_the_first_failing_rule(spark):
    from tendero.operators.sales import validate_sales
    from tendero.schemas import POS_FEED

    at = datetime(2025, 1, 10, 10)
    one, zero, minus = Decimal("1.0000"), Decimal("0.0000"), Decimal("-1.00")
    price, total = Decimal("2.00"), Decimal("2.00")
    template = spark.createDataFrame([], POS_FEED)

    def line(sid, sold, qty, unit, tot, processed=False):
        """A till line made up for the test."""
        values = {c: None for c in template.columns}
        values.update(staging_id=sid, sold_at=sold, quantity=qty, unit_price=unit, total=tot,
                      processed=processed, ticket_id=f"T{sid}")
        return tuple(values[c] for c in template.columns)

    staged = spark.createDataFrame([
        line(1, None, zero, None, None), line(2, at, None, price, total),
        line(3, at, one, minus, total), line(4, at, one, price, None),
        line(5, at, one, price, total), line(6, at, one, price, total, None),
        line(7, at, one, price, total, True),
    ], template.schema)
    got = {r["staging_id"]: (r["status"], r["reason"]) for r in validate_sales(staged).collect()}
    assert got == {1: ("rejected", "missing_date"), 2: ("rejected", "bad_quantity"),
                   3: ("rejected", "bad_price"), 4: ("rejected", "missing_total"),
                   5: ("valid", None)}


def test_key_lookup_prefers_the_greatest_current_key(spark):
    from tendero.operators.sales import resolve_sales_keys

    # Tiny dimensions and till lines made up for the test.
    products = spark.createDataFrame([(1, 10, True), (1, 11, True), (2, 20, False)],
                                     "product_id BIGINT, product_key BIGINT, is_current BOOLEAN")
    stores = spark.createDataFrame([(5, 50, True)],
                                   "store_id BIGINT, store_key BIGINT, is_current BOOLEAN")
    customers = spark.createDataFrame([(7, 70, True), (8, 80, False)],
                                      "customer_id BIGINT, customer_key BIGINT, is_current BOOLEAN")
    employees = spark.createDataFrame([(3, 30, True)],
                                      "employee_id BIGINT, employee_key BIGINT, is_current BOOLEAN")
    lines = spark.createDataFrame([
        (1, datetime(2025, 1, 3, 9), 1, 5, 7, 3),
        (2, datetime(2025, 1, 4, 9), 2, 9, 8, None),
        (3, datetime(2025, 1, 5, 9), None, None, None, None),
    ], "staging_id BIGINT, sold_at TIMESTAMP_NTZ, product_id BIGINT, store_id BIGINT, "
       "customer_id BIGINT, employee_id BIGINT")
    cols = ["date_key", "product_key", "store_key", "customer_key", "employee_key"]

    def keys(fallback):
        resolved = resolve_sales_keys(lines, products, stores, customers, employees, fallback)
        return {r["staging_id"]: tuple(r[c] for c in cols) for r in resolved.collect()}

    assert keys(-1) == {1: (20250103, 11, 50, 70, 30), 2: (20250104, -1, -1, None, None),
                        3: (20250105, -1, -1, None, None)}
    assert keys(1)[3] == (20250105, 1, 1, None, None)


def test_measures_round_exact_halves_away_from_zero(spark):
    from tendero.operators.sales import derive_sales_measures

    # Till prices and quantities made up for the test.
    rows = spark.createDataFrame(
        [(1, Decimal("1.25"), Decimal("1.0000")), (2, Decimal("0.05"), Decimal("0.1000")),
         (3, Decimal("3.33"), Decimal("2.5000"))],
        "staging_id BIGINT, unit_price DECIMAL(18,2), quantity DECIMAL(18,4)")
    got = {r["staging_id"]: (r["cost"], r["margin"]) for r in derive_sales_measures(rows).collect()}
    assert got[1] == (Decimal("0.88"), Decimal("0.38"))
    assert got[2] == (Decimal("0.00"), Decimal("0.00"))
    assert got[3] == (Decimal("5.83"), Decimal("2.50"))


def test_erased_data_does_not_come_back(spark, root, scratch_dir):
    before = read_table(spark, root, "customer_versions")
    first = loads.erase_customers(spark, root, scratch_dir).collect()
    erased = {r.customer_id for r in first if r.full_name == "ELIMINADO"}
    staged = read_table(spark, root, "customer_feed").where("NOT processed").where(F.col("customer_id").isin(erased))
    assert erased and staged.count() > 0
    assert diff_rows(loads.erase_customers(spark, root, scratch_dir).collect(), first) == []
    loads.customer_scd2_load(spark, root, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    personal = ["document_number", "email", "phone"]
    for name in ("customer_versions", "customer_feed", "customer_contacts"):
        rows = wh.current(name, TABLES[name])
        assert rows.columns == read_table(spark, root, name).columns
        own = rows.where(F.col("customer_id").isin(erased))
        assert own.count() > 0 and own.where(F.coalesce(*personal).isNotNull() | (F.col("full_name") != "ELIMINADO")).count() == 0
        assert rows.where(~F.col("customer_id").isin(erased) & (F.col("full_name") == "ELIMINADO")).count() == 0
    assert wh.current("customer_versions").count() > before.count()  # the load itself took place
    done = wh.read_parts(loads.ERASURES, loads.ERASURES_SCHEMA)
    assert done.count() == done.dropDuplicates(["request_id", "customer_id"]).count() > 0
