"""Physical plans: no Python in report plans, broadcast calendar, pushed date filters."""

from tendero.jobs import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_evaluation(spark, root):
    for name in ("sales_by_month", "bcg_matrix", "daily_consolidated", "stockout_days",
                 "unmatched_fact_keys", "customer_cohorts", "ticket_value_quantiles"):
        plan = _plan(getattr(reports, name)(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_calendar_join_is_broadcast(spark, root):
    plan = _plan(reports.sales_by_month(spark, root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_daily_kpis_filter_reaches_the_scan(spark, root):
    df = reports.daily_kpis(spark, root)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(date_key,20241216)" in plan.replace(" ", "")


def _single_partition_inputs(plan: str) -> list[list[str]]:
    """The subtree text under each single-partition exchange in a plan string."""
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return next((i for i, ch in enumerate(line) if ch.isalnum()), len(line))

    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            d, sub = depth(line), []
            for later in lines[i + 1:]:
                if depth(later) <= d:
                    break
                sub.append(later)
            found.append(sub)
    return found


def test_no_report_gathers_unaggregated_rows_in_one_partition(spark, root):
    from tendero.jobs.registry import JOBS

    for name, job in JOBS.items():
        if job.__module__ != reports.__name__:
            continue
        plan = _plan(job(spark, root))
        for subtree in _single_partition_inputs(plan):
            assert any("Aggregate" in line for line in subtree), name


def test_daily_kpis_prune_month_partitions_of_a_loaded_fact(spark, small_root, scratch_dir):
    from datetime import datetime

    from tendero.jobs import loads
    from tendero.operators.calendar import session_calendar
    from tendero.plans.sales import daily_kpis
    from tendero.schemas import TICKET_FACTS
    from tendero.sources.warehouse import Warehouse

    loads.incremental_sales_load(spark, small_root, warehouse=scratch_dir)
    facts = Warehouse(spark, scratch_dir).facts(TICKET_FACTS)
    report = daily_kpis(facts, session_calendar(spark), datetime(2025, 1, 15, 12))
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan and "202412" in plan
    assert report.count() > 0


def test_loads_do_not_broadcast_what_grows(spark, small_root, scratch_dir):
    from tendero.jobs import loads
    from tendero.sources.tables import read_table
    from tendero.sources.warehouse import Warehouse

    assert _plan(loads.resolve_sales_keys(spark, small_root)).count("SortMergeJoin") >= 2  # products and customers
    feed, wh = read_table(spark, small_root, "pos_feed"), Warehouse(spark, scratch_dir)
    wh.mark_consumed("pos_feed", feed.limit(5), "B1")
    plan = _plan(wh.feed_state("pos_feed", feed))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_cube_deals_tickets_to_more_tasks_as_sales_grow(spark, small_root, monkeypatch):
    from tendero.plans import consolidated

    monkeypatch.setattr(consolidated, "LINES_PER_TASK", 50)
    tasks = reports._facts(spark, small_root).count() // 50 + 1
    assert tasks > 8 and f", {tasks})" in _plan(reports.sales_cube(spark, small_root))
