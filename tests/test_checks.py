"""Dimension checks on small made-up histories with one known fault each."""

from datetime import date

from pyspark.sql import functions as F

from tendero.operators.quality import check_dimension_constraints, scd_history_check
from tendero.schemas import TABLES


def _empty(spark, name):
    return spark.createDataFrame([], TABLES[name])


def _stores(spark, rows):
    """Store versions made up for the test: (key, code, name, from, to, current, version)."""
    template = _empty(spark, "store_versions")
    full = []
    for key, code, name, start, end, current, version in rows:
        values = {c: None for c in template.columns}
        values.update(store_key=key, store_id=key, store_code=code, store_name=name,
                      city="Quito", province="Pichincha", region="Sierra", valid_from=start,
                      valid_to=end, is_current=current, version=version)
        full.append(tuple(values[c] for c in template.columns))
    return spark.createDataFrame(full, template.schema)


def _dims(spark, stores):
    return {"product_versions": _empty(spark, "product_versions"),
            "customer_versions": _empty(spark, "customer_versions"),
            "store_versions": stores,
            "employee_versions": _empty(spark, "employee_versions")}


def test_history_rules_each_catch_their_fault(spark):
    d = date
    stores = _stores(spark, [
        (1, "OK", "a", d(2024, 1, 1), d(2024, 5, 31), False, 1),
        (2, "OK", "b", d(2024, 6, 1), None, True, 2),
        (3, "GAP", "a", d(2024, 1, 1), d(2024, 5, 30), False, 1),
        (4, "GAP", "b", d(2024, 6, 1), None, True, 2),
        (5, "OPEN", "a", d(2024, 1, 1), None, True, 1),
        (6, "OPEN", "b", d(2024, 6, 1), None, True, 2),
        (7, "NONE", "a", d(2024, 1, 1), d(2024, 5, 31), False, 1),
        (8, "ORDER", "a", d(2024, 1, 1), d(2024, 5, 31), False, 1),
        (9, "ORDER", "b", d(2024, 6, 1), None, True, 3),
        (10, "CLOSED", "a", d(2024, 1, 1), d(2024, 5, 31), True, 1),
        (-1, "UNKNOWN", "?", d(2024, 1, 1), None, False, 7),
    ])
    found = {(r["business_key"], r["rule"])
             for r in scd_history_check(_dims(spark, stores)).collect()}
    assert found == {
        ("GAP", "gap_or_overlap"),
        ("OPEN", "several_current"), ("OPEN", "open_not_last"),
        ("NONE", "no_current"),
        ("ORDER", "version_order"),
        ("CLOSED", "open_not_last"),
    }


def test_constraint_rules_each_catch_their_fault(spark):
    d = date
    stores = _stores(spark, [
        (1, "TDA-1", "Centro", d(2024, 1, 1), None, True, 1),
        (1, "TDA-2", "Norte", d(2024, 1, 1), None, True, 1),
        (3, "TDA-3", None, d(2024, 1, 1), None, True, 1),
        (4, "TDA-" + "9" * 30, "Sur", d(2024, 1, 1), None, True, 1),
        (5, "TDA-5", "Este", d(2024, 1, 1), None, True, 1),
        (6, "TDA-5", "Este nuevo", d(2024, 2, 1), None, True, 2),
    ])
    found = {(r["rule"], r["key_value"], r["rows"]) for r in
             check_dimension_constraints(_dims(spark, stores))
             .where(F.col("table_name") == "store_versions").collect()}
    assert found == {("duplicate_key", "1", 2), ("null_required", "3", 1),
                     ("too_long", "4", 1), ("several_current", "TDA-5", 2)}


def test_run_log_fold_dedupes_and_keeps_the_latest_close(spark):
    from datetime import datetime

    from tendero.operators.runlog import etl_run_durations, event_rows, make_event, run_log_fold

    t = datetime
    # Load-process events made up for the test.
    events = event_rows(spark, [
        make_event(1, 10, "carga_ventas", "INICIO", t(2025, 1, 1, 8), "B1", "etl"),
        make_event(2, 10, "carga_ventas", "INICIO", t(2025, 1, 1, 8), "B1", "etl"),
        make_event(3, 10, "carga_ventas", "ERROR", t(2025, 1, 1, 8, 0, 30), "B1", "etl",
                   error="timeout"),
        make_event(4, 10, "carga_ventas", "EXITOSO", t(2025, 1, 1, 8, 1, 5, 900000), "B1",
                   "etl", processed=5, inserted=4, updated=1),
        make_event(5, 11, "carga_ventas", "INICIO", t(2025, 1, 2, 8), "B2", "etl"),
    ]).withColumn("host_name", F.lit("etl-node"))
    runs = {r["run_id"]: r for r in run_log_fold(events).collect()}
    assert runs[10]["status"] == "EXITOSO" and runs[10]["duration_seconds"] == 65
    assert runs[10]["rows_inserted"] == 4 and runs[10]["error_message"] is None
    assert runs[11]["status"] == "INICIO" and runs[11]["ended_at"] is None
    summary = etl_run_durations(run_log_fold(events)).first()
    assert (summary["runs"], summary["succeeded"], summary["open_runs"]) == (2, 1, 1)
    assert summary["max_seconds"] == 65
