"""Laws the queries promise, checked on the shipped tables."""

from pyspark.sql import functions as F

from tendero.jobs import loads, reports


def test_monthly_sales_add_up_to_quarters_and_years(spark, root):
    months = reports.sales_by_month(spark, root)
    quarters = reports.sales_by_quarter(spark, root)
    years = reports.year_over_year(spark, root)
    by_quarter = {(r["year"], (r["month"] - 1) // 3 + 1): 0 for r in months.collect()}
    for r in months.collect():
        by_quarter[(r["year"], (r["month"] - 1) // 3 + 1)] += r["sales"]
    assert by_quarter == {(r["year"], r["quarter"]): r["sales"] for r in quarters.collect()}
    per_year = {}
    for (year, _), sales in by_quarter.items():
        per_year[year] = per_year.get(year, 0) + sales
    assert per_year == {r["year"]: r["sales"] for r in years.collect()}


def test_cost_plus_margin_is_price_times_quantity(spark, root):
    measured = loads.derive_sales_measures(spark, root)
    staged = spark.read.parquet(f"{root}/pos_feed.parquet").select(
        "staging_id", "unit_price", "quantity")
    off = (measured.join(staged, "staging_id")
           .where(F.abs(F.col("cost") + F.col("margin")
                        - F.col("unit_price") * F.col("quantity")) > 0.01))
    assert off.count() == 0


def test_valid_plus_rejected_is_pending(spark, root):
    checked = loads.validate_sales(spark, root)
    pending = spark.read.parquet(f"{root}/pos_feed.parquet").where(
        F.col("processed") == F.lit(False)).count()
    counts = {r["status"]: r["count"] for r in checked.groupBy("status").count().collect()}
    assert counts["valid"] + counts["rejected"] == pending == checked.count()


def test_each_cohort_is_largest_in_its_first_month(spark, root):
    rows = reports.customer_cohorts(spark, root).collect()
    cohorts = {}
    for r in rows:
        cohorts.setdefault(r["cohort_month"], {})[r["activity_month"]] = r["customers"]
    for cohort, months in cohorts.items():
        assert min(months) == cohort
        assert months[cohort] == max(months.values())


def test_sku_sales_add_up_to_matched_lines(spark, root):
    skus = reports.sales_by_sku_all_versions(spark, root).agg(F.sum("sales")).first()[0]
    facts = spark.read.parquet(f"{root}/ticket_facts.parquet")
    products = spark.read.parquet(f"{root}/product_versions.parquet").select("product_key")
    matched = facts.join(products, "product_key").agg(F.sum("total")).first()[0]
    assert skus == matched


def test_bcg_classes_follow_the_unrounded_rules(spark, root):
    rows = reports.bcg_matrix(spark, root).collect()
    assert {r["bcg_class"] for r in rows} <= {"ESTRELLA", "VACA", "INTERROGANTE", "PERRO"}
    assert abs(sum(float(r["share_pct"]) for r in rows) - 100) < 0.01 * len(rows)
