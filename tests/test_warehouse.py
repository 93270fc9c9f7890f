"""The lasting warehouse: any batch id loads, consumed rows are found cheaply, merges write what they change,
repairs reach the reports."""

from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from tendero.__main__ import main
from tendero.jobs import loads, reports
from tendero.operators import scd
from tendero.oracle import oracle_queries
from tendero.sources.tables import read_table
from tendero.schemas import TABLES
from tendero.sources import warehouse
from tendero.sources.warehouse import ID_RANGE_BITS, LoadedTables, Warehouse

from .duck import diff_rows


@pytest.mark.parametrize("batch_id", ["2025-01-15T12:00", "a/b=c %d ", "00123", "2025-01-15"])
def test_any_batch_id_loads_every_pending_line_once(spark, small_root, scratch_dir, batch_id):
    pending = read_table(spark, small_root, "pos_feed").where("NOT processed").count()
    first = loads.incremental_sales_load(spark, small_root, scratch_dir, batch_id=batch_id)
    wh = Warehouse(spark, scratch_dir)
    lines = first.count()
    assert lines > 0 and lines + wh.read_batch("sales_quarantine", batch_id).count() == pending
    assert {r.batch_id for r in first.select("batch_id").distinct().collect()} == {batch_id}
    assert loads.incremental_sales_load(spark, small_root, scratch_dir, batch_id=batch_id).count() == lines
    assert wh.loaded_facts().count() == lines
    later = read_table(spark, small_root, "pos_feed").withColumn("staging_id", F.col("staging_id") + 10**6)
    with pytest.raises(ValueError, match="already loaded"):
        loads.load_sales(wh, later, loads.current_dimensions(spark, small_root), batch_id, loads.LOAD_AS_OF)


def test_command_line_takes_a_time_as_batch_id(spark, small_root, scratch_dir, monkeypatch):
    monkeypatch.setattr("tendero.__main__.build_session", lambda **_: spark)
    main(["incremental_sales_load", small_root, "--warehouse", scratch_dir, "--batch-id", "2025-01-15T12:00"])
    assert Warehouse(spark, scratch_dir).batch_facts("2025-01-15T12:00").count() > 0


def test_only_matching_ranges_of_consumed_ids_are_read(spark, small_root, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    feed = read_table(spark, small_root, "pos_feed")
    for far in range(3):
        moved = F.col("staging_id") + (far << ID_RANGE_BITS + 1)
        wh.mark_consumed("pos_feed", feed.withColumn("staging_id", moved), f"B{far}")
    state = wh.feed_state("pos_feed", feed)
    assert state.where("NOT processed").count() == 0
    state.collect()
    plan = state._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(id_range" in plan.toString()
    opened = [line for line in _file_counts(plan) if "pos_feed_consumed" in line[0]]
    assert opened and all(files <= 2 for _, files in opened)


def _file_counts(plan) -> list[tuple[str, int]]:
    """(location, files opened) of every file scan of an executed plan."""
    nodes, found = [plan], []
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "FileSourceScanExec":
            found.append((node.relation().location().rootPaths().toString(),
                          node.metrics().apply("numFiles").value()))
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found


def test_merges_write_only_the_rows_they_change(spark, small_root, scratch_dir, monkeypatch):
    monkeypatch.setattr(warehouse, "CHANGES_KEPT", 2)
    loads.customer_scd2_load(spark, small_root, scratch_dir)
    feed = read_table(spark, small_root, "customer_feed").where("customer_id IS NOT NULL")
    written = []
    for day in range(1, 5):  # every day three customers, two of them of the day before, move to another segment
        ids = [r[0] for r in feed.select("customer_id").distinct().orderBy("customer_id").limit(day + 2).collect()[-3:]]
        news = (feed.where(F.col("customer_id").isin(ids)).withColumn("segment", F.lit(f"made up {day}"))
                .withColumns({"staging_id": F.col("staging_id") + day * 10**6, "processed": F.lit(False)}))
        wh, as_of = Warehouse(spark, scratch_dir), loads.LOAD_AS_OF + timedelta(days=day)
        dim = wh.current("customer_versions", TABLES["customer_versions"])
        want = scd.merge_customers(dim, news, as_of).dim.collect()
        counts = loads.load_customers(wh, dim, news, f"D{day}", as_of)
        assert (counts.rows_inserted, counts.rows_updated) == (3, 3)
        for handle in (wh, Warehouse(spark, scratch_dir)):
            assert diff_rows(handle.current("customer_versions").collect(), want) == []
        written.append(spark.read.parquet(wh._registry()["customer_versions"][-1]).count())
    assert written[0] == written[1] == written[3] == 6 and written[2] == len(want) - 3


def test_record_that_arrives_after_a_later_one_changes_nothing(spark, small_root, scratch_dir):
    loads.customer_scd2_load(spark, small_root, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    before = wh.current("customer_versions", TABLES["customer_versions"])
    last = read_table(spark, small_root, "customer_feed").where("NOT processed").groupBy("customer_id").agg(
        F.max("staging_id").alias("last"))
    late = (read_table(spark, small_root, "customer_feed").where("NOT processed").join(last, "customer_id")
            .where("staging_id = last").drop("last").withColumn("full_name", F.lit("made up"))
            .withColumn("staging_id", F.col("staging_id") - 10**6))
    counts = loads.load_customers(wh, before, late, "late", loads.LOAD_AS_OF + timedelta(days=1))
    assert counts.rows_processed > 0 and counts.rows_inserted == counts.rows_updated == 0
    assert diff_rows(wh.current("customer_versions").collect(), before.collect()) == []


def _repaired_by_sql(root: str) -> tuple[list[tuple], list[tuple]]:
    """(monthly report, repaired fact) after a load and a repair, by the SQL of both steps."""
    sql = oracle_queries()
    con = duckdb.connect()
    for name in ("pos_feed", "product_versions", "store_versions", "customer_versions", "employee_versions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    con.execute(f"""CREATE TABLE ticket_facts AS SELECT * FROM '{root}/ticket_facts.parquet'
                    UNION ALL BY NAME ({sql['incremental_sales_load']})""")
    con.execute(f"CREATE TABLE repaired AS {sql['repair_sales_fact']}")
    months = con.execute("""
        SELECT b.date_key // 10000 AS year, b.date_key // 100 % 100 AS month, count(r.sales_key), sum(r.total),
               count(*) - count(r.sales_key),
               count(*) FILTER (r.sales_key IS NOT NULL AND
                   (r.product_key, r.store_key, r.customer_key, r.employee_key)
                   IS DISTINCT FROM (b.product_key, b.store_key, b.customer_key, b.employee_key))
        FROM ticket_facts b LEFT JOIN repaired r USING (sales_key)
        WHERE b.date_key BETWEEN 20200101 AND 20301231
              AND try_strptime(CAST(b.date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    return months, con.execute("SELECT * FROM repaired").fetchall()


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_repaired_fact_is_what_reports_read_and_later_loads_extend(spark, tables, request, scratch_dir):
    root = request.getfixturevalue(tables)
    months, fact = _repaired_by_sql(root)
    first = loads.repaired_warehouse_report(spark, root, scratch_dir).collect()
    assert diff_rows(first, months) == [] and sum(r.copies_removed for r in first) > 0
    held = LoadedTables(spark, root, scratch_dir)
    assert diff_rows(held.table("ticket_facts").collect(), fact) == []
    assert reports.duplicate_ticket_lines(spark, held).count() == 0
    again = loads.repaired_warehouse_report(spark, root, scratch_dir, batch_id="next").collect()
    assert [(*r[:4], 0, 0) for r in first] == [tuple(r) for r in again]
    retried = loads.incremental_sales_load(spark, root, scratch_dir)  # the repaired batch once more
    assert retried.count() > 0
    assert diff_rows(LoadedTables(spark, root, scratch_dir).table("ticket_facts").collect(), fact) == []
