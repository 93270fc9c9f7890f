"""Slowly changing dimensions.

``scd2_merge`` is the one type-2 merge behind the product, customer and store
loaders. Staged records are reduced to one winner per business key, labelled
new, changed or unchanged against the key's current version (NULL-safe), and
turned into actions:

* changed, effective after the current version started: close it the day
  before and add a version numbered one higher;
* changed on the day the current version started: overwrite it in place;
* changed with an earlier effective date: ignored;
* unknown key: add version 1.

Keys missing from staging stay current (there are no deletes), a change to an
untracked column alone is ignored, and a rerun with the same staging changes
nothing because the winners then match their current versions. New rows get
dense surrogate keys above the current maximum, in business-key order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.keys import assign_surrogate_keys
from tendero.operators.sales import pending

COUNTRY = "Ecuador"

#: What a staged record needs to be merged.
REQUIRED = {
    "product_feed": ("sku", "updated_at"),
    "customer_feed": ("customer_id",),
    "store_feed": ("store_code",),
    "employee_feed": ("employee_id", "employee_number", "full_name", "updated_at"),
}


def missing_value(feed_table: str) -> Column:
    """The first required value a staged record lacks, as ``missing_<column>``; else NULL."""
    return F.coalesce(*[F.when(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED[feed_table]])


def mergeable(feed: DataFrame, feed_table: str) -> DataFrame:
    """Pending records with every required value."""
    return pending(feed).where(missing_value(feed_table).isNull())


def normalized_code(c: str | Column) -> Column:
    """A business code compared without case or surrounding spaces."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one greatest by ``order_by`` (NULLs lowest).

    ``max_by`` over a struct is a partial aggregate, so a key staged very many
    times is still reduced map-side instead of gathered into one task.
    """
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*order_by)).alias("_winner"))
    return picked.select(key, *[F.col("_winner")[c].alias(c) for c in others])


@dataclass(frozen=True)
class ScdSpec:
    """How one dimension is versioned.

    ``business_key`` names the key column in the staged winners; the dimension
    value compared with it is ``dim_business_key`` (for example the SKU
    normalized). ``new_row`` maps dimension columns to expressions over the
    winners for inserted rows; ``overwrite`` lists the columns an in-place
    change takes from staging.
    """

    surrogate_key: str
    business_key: str
    dim_business_key: Callable[[], Column]
    tracked: tuple[str, ...]
    new_row: Callable[[], dict[str, Column]]
    overwrite: tuple[str, ...]


@dataclass
class MergeResult:
    """A merged dimension, and of its rows those that the merge added or changed."""

    dim: DataFrame
    written: DataFrame
    changes: DataFrame
    inserted: DataFrame
    closed: DataFrame
    overwritten: DataFrame


def _current_versions(dim: DataFrame, spec: ScdSpec) -> DataFrame:
    """Per business key, the current version with the greatest surrogate key."""
    sk = spec.surrogate_key
    keep = [sk, "valid_from", "version", *spec.tracked]
    current = dim.where(F.col("is_current")).withColumn("_bk", spec.dim_business_key())
    picked = current.groupBy("_bk").agg(
        F.max_by(F.struct(*keep), F.col(sk)).alias("_c"))
    return picked.select(F.col("_bk"), *[F.col("_c")[c].alias(f"_cur_{c}") for c in keep])


def detect_changes(dim: DataFrame, winners: DataFrame, spec: ScdSpec) -> DataFrame:
    """Winners labelled 'new', 'changed' or 'unchanged', with the compared version."""
    current = _current_versions(dim, spec)
    joined = winners.join(current, winners[spec.business_key] == current["_bk"], "left")
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    cur_key = F.col(f"_cur_{spec.surrogate_key}")
    change = F.when(cur_key.isNull(), "new").when(same, "unchanged").otherwise("changed")
    starts = F.col("_cur_valid_from")
    action = (F.when(cur_key.isNull(), "insert")
              .when(same, "none")
              .when(F.col("effective") > starts, "close")
              .when(F.col("effective") == starts, "overwrite")
              .otherwise("ignore"))
    return (joined.drop("_bk").withColumn("change", change).withColumn("action", action)
            .withColumn("current_key", cur_key))


def scd2_merge(dim: DataFrame, winners: DataFrame, spec: ScdSpec,
               loaded_at: datetime | None = None) -> MergeResult:
    """Apply one batch of staged winners to a dimension as type-2 history.

    ``winners`` has one row per business key with an ``effective`` date and
    the staged attributes under their dimension names. The labelled changes
    (one row per staged key) are checkpointed, so the new dimension, the
    inserted rows and the counts all come from one evaluation.
    """
    sk = spec.surrogate_key
    changes = detect_changes(dim, winners, spec).checkpoint(eager=True)
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at else None

    touching = changes.where(F.col("action").isin("close", "overwrite")).select(
        F.col("current_key").alias(sk), F.col("action").alias("_action"),
        F.col("effective").alias("_effective"),
        *[F.col(c).alias(f"_new_{c}") for c in spec.overwrite])
    closing = F.col("_action") == "close"
    rewriting = F.col("_action") == "overwrite"
    columns = []
    for c in dim.columns:
        value = F.col(c)
        if c == "valid_to":
            value = F.when(closing, F.date_sub("_effective", 1)).otherwise(value)
        elif c == "is_current":
            value = F.when(closing, F.lit(False)).otherwise(value)
        elif c in spec.overwrite:
            value = F.when(rewriting, F.col(f"_new_{c}")).otherwise(value)
        elif c == "updated_at" and stamp is not None:
            value = F.when(F.col("_action").isNotNull(), stamp).otherwise(value)
        columns.append(value.cast(dim.schema[c].dataType).alias(c))

    adding = changes.where(F.col("action").isin("insert", "close"))
    base_key = dim.agg(F.coalesce(F.max(sk), F.lit(0)).alias("_max"))
    keyed = assign_surrogate_keys(adding, sk, [spec.business_key], start=base_key)
    attrs = spec.new_row()
    version = F.when(F.col("action") == "close", F.col("_cur_version") + 1).otherwise(1)
    defaults: dict[str, Column] = {
        sk: F.col(sk), "valid_from": F.col("effective"), "valid_to": F.lit(None),
        "is_current": F.lit(True), "version": version,
    }
    if stamp is not None:
        defaults.update({"created_at": stamp, "updated_at": stamp})
    new_rows = keyed.select(*[
        (defaults[c] if c in defaults else attrs.get(c, F.lit(None)))
        .cast(dim.schema[c].dataType).alias(c) for c in dim.columns])

    return MergeResult(
        dim=dim.join(touching, sk, "left").select(*columns).unionByName(new_rows),
        written=dim.join(touching, sk).select(*columns).unionByName(new_rows), changes=changes, inserted=new_rows,
        closed=changes.where(F.col("action") == "close"),
        overwritten=changes.where(F.col("action") == "overwrite"))


# ---------------------------------------------------------------- products

PRODUCT_TRACKED = ("name", "sale_price", "category", "status")
PRODUCT_ATTRIBUTES = ("product_id", "name", "description", "category", "subcategory",
                      "brand", "model", "size", "color", "cost_price", "sale_price",
                      "supplier", "status")


def list_margin_pct(price: str = "sale_price", cost: str = "cost_price") -> Column:
    """(price - cost) / price x 100 rounded to 2 places; NULL at price 0 or past +-999.99."""
    raw = F.try_divide(F.col(price) - F.coalesce(F.col(cost), F.lit(0)), F.col(price))
    rounded = F.round(raw * F.lit(100), 2)
    return F.when(F.abs(rounded) <= F.lit(999.99), rounded).cast("decimal(5,2)")


PRODUCT_SPEC = ScdSpec(
    surrogate_key="product_key",
    business_key="sku",
    dim_business_key=lambda: normalized_code("sku"),
    tracked=PRODUCT_TRACKED,
    new_row=lambda: {c: F.col(c) for c in (*PRODUCT_ATTRIBUTES, "sku", "list_margin_pct")},
    overwrite=(*PRODUCT_ATTRIBUTES, "list_margin_pct"),
)


def product_winners(feed: DataFrame) -> DataFrame:
    """Pending ERP records with a SKU and change time, the latest per normalized SKU."""
    rows = mergeable(feed, "product_feed").withColumn("sku", normalized_code("sku"))
    winners = latest_per_key(rows.select("sku", "staging_id", "updated_at",
                                         *PRODUCT_ATTRIBUTES), "sku",
                             ["updated_at", "staging_id"])
    return (winners.withColumn("effective", F.to_date("updated_at"))
            .withColumn("list_margin_pct", list_margin_pct()))


def merge_products(dim: DataFrame, feed: DataFrame,
                   loaded_at: datetime | None = None) -> MergeResult:
    return scd2_merge(dim, product_winners(feed), PRODUCT_SPEC, loaded_at)


def detect_product_changes(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Each pending staged SKU labelled new, changed or unchanged."""
    changes = detect_changes(dim, product_winners(feed), PRODUCT_SPEC)
    return changes.select("sku", "change", "staging_id", "current_key").orderBy("sku")


# ---------------------------------------------------------------- customers

CUSTOMER_TRACKED = ("full_name", "email", "segment")
CUSTOMER_ATTRIBUTES = ("full_name", "email", "segment", "city", "document_number",
                       "document_type", "phone", "birth_date", "gender", "registered_on")

CUSTOMER_SPEC = ScdSpec(
    surrogate_key="customer_key",
    business_key="customer_id",
    dim_business_key=lambda: F.col("customer_id"),
    tracked=CUSTOMER_TRACKED,
    new_row=lambda: {c: F.col(c) for c in ("customer_id", *CUSTOMER_ATTRIBUTES)},
    overwrite=CUSTOMER_ATTRIBUTES,
)


def customer_winners(feed: DataFrame, effective: date) -> DataFrame:
    """Pending CRM records with an id, the one with the greatest staging id per id."""
    rows = mergeable(feed, "customer_feed")
    winners = latest_per_key(rows.select("customer_id", "staging_id", *CUSTOMER_ATTRIBUTES),
                             "customer_id", ["staging_id"])
    return winners.withColumn("effective", F.lit(effective).cast("date"))


def merge_customers(dim: DataFrame, feed: DataFrame, as_of: datetime) -> MergeResult:
    return scd2_merge(dim, customer_winners(feed, _day(as_of)), CUSTOMER_SPEC, as_of)


# ---------------------------------------------------------------- stores

STORE_TRACKED = ("store_name", "status")
STORE_ATTRIBUTES = ("store_id", "store_name", "store_type", "address", "city", "province",
                    "region", "postal_code", "phone", "manager", "opened_on", "status")

STORE_SPEC = ScdSpec(
    surrogate_key="store_key",
    business_key="store_code",
    dim_business_key=lambda: normalized_code("store_code"),
    tracked=STORE_TRACKED,
    new_row=lambda: {**{c: F.col(c) for c in (*STORE_ATTRIBUTES, "store_code")},
                     "country": F.lit(COUNTRY)},
    overwrite=STORE_ATTRIBUTES,
)


def store_winners(feed: DataFrame, effective: date) -> DataFrame:
    """Pending store records with a code, the greatest staging id per normalized code."""
    rows = mergeable(feed, "store_feed").withColumn("store_code", normalized_code("store_code"))
    winners = latest_per_key(rows.select("store_code", "staging_id", *STORE_ATTRIBUTES),
                             "store_code", ["staging_id"])
    return winners.withColumn("effective", F.lit(effective).cast("date"))


def merge_stores(dim: DataFrame, feed: DataFrame, as_of: datetime) -> MergeResult:
    return scd2_merge(dim, store_winners(feed, _day(as_of)), STORE_SPEC, as_of)


# ---------------------------------------------------------------- employees

EMPLOYEE_TRACKED = ("full_name", "job_title", "department", "store_id", "status")
EMPLOYEE_ATTRIBUTES = ("employee_number", "full_name", "job_title", "department", "store_id",
                       "hired_on", "terminated_on", "status")

EMPLOYEE_SPEC = ScdSpec(
    surrogate_key="employee_key",
    business_key="employee_id",
    dim_business_key=lambda: F.col("employee_id"),
    tracked=EMPLOYEE_TRACKED,
    new_row=lambda: {c: F.col(c) for c in ("employee_id", *EMPLOYEE_ATTRIBUTES)},
    overwrite=EMPLOYEE_ATTRIBUTES,
)


def employee_winners(feed: DataFrame) -> DataFrame:
    """Pending HR records with id, number, name and change time, the latest per id."""
    rows = mergeable(feed, "employee_feed")
    winners = latest_per_key(rows.select("employee_id", "staging_id", "updated_at",
                                         *EMPLOYEE_ATTRIBUTES), "employee_id",
                             ["updated_at", "staging_id"])
    return winners.withColumn("effective", F.to_date("updated_at"))


def merge_employees(dim: DataFrame, feed: DataFrame,
                    loaded_at: datetime | None = None) -> MergeResult:
    """Type-2 merge of staged HR records, effective on the day of the change; a new name,
    job, department, store or status opens a new version."""
    return scd2_merge(dim, employee_winners(feed), EMPLOYEE_SPEC, loaded_at)


def _day(moment: datetime | date) -> date:
    return moment.date() if isinstance(moment, datetime) else moment


# ---------------------------------------------------------------- type 1 and first loads

def scd1_overwrite(dim: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                   dim_key: Column | None = None) -> DataFrame:
    """Correct ``columns`` in place on every version of each updated key.

    ``updates`` has one row per ``key``; a NULL staged value keeps the old one.
    No row is added or closed and validity columns are untouched.
    """
    lookup = updates.select(F.col(key).alias("_key"),
                            *[F.col(c).alias(f"_new_{c}") for c in columns])
    left_key = dim_key if dim_key is not None else F.col(key)
    joined = dim.join(lookup, left_key == F.col("_key"), "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
        for c in dim.columns])


def scd1_product_overwrite(dim: DataFrame, feed: DataFrame,
                           columns: Sequence[str] = ("brand", "supplier")) -> DataFrame:
    """Brand and supplier corrections from the pending ERP feed, on all versions."""
    rows = (pending(feed).where(F.col("sku").isNotNull())
            .withColumn("sku", normalized_code("sku")))
    latest = latest_per_key(rows.select("sku", "updated_at", "staging_id", *columns), "sku",
                            ["updated_at", "staging_id"])
    return scd1_overwrite(dim, latest, "sku", columns, dim_key=normalized_code("sku"))


def initial_product_load(feed: DataFrame, valid_from: date, cost_ratio: float = 0.7,
                         list_margin: float = 30.0) -> DataFrame:
    """First load of an empty product dimension: one current version per SKU.

    Keys and product ids are the SKU's rank in ascending order. Cost is the
    price times ``cost_ratio``; the list margin is fixed.
    """
    rows = feed.where(F.col("sku").isNotNull()).withColumn("sku", normalized_code("sku"))
    winners = latest_per_key(
        rows.select("sku", "updated_at", "staging_id", "name", "category", "subcategory",
                    "brand", "sale_price"), "sku", ["updated_at", "staging_id"])
    keyed = assign_surrogate_keys(winners, "product_key", ["sku"])
    return keyed.select(
        "product_key", F.col("product_key").alias("product_id"), "sku", "name",
        F.concat(F.lit("Producto de ejemplo de la categoría "), F.col("category"))
        .alias("description"),
        "category", "subcategory", "brand", F.col("sale_price").cast("decimal(10,2)"),
        F.round(F.col("sale_price") * F.lit(cost_ratio).cast("decimal(3,2)"), 2)
        .cast("decimal(10,2)").alias("cost_price"),
        F.lit(list_margin).cast("decimal(5,2)").alias("list_margin_pct"),
        F.lit("Activo").alias("status"), F.lit(valid_from).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        F.lit(1).alias("version"))


def initial_store_load(feed: DataFrame, valid_from: date, country: str = COUNTRY) -> DataFrame:
    """First load of an empty store dimension: one current version per store code."""
    rows = (feed.where(F.col("store_code").isNotNull())
            .withColumn("store_code", normalized_code("store_code")))
    winners = latest_per_key(
        rows.select("store_code", "staging_id", "store_name", "store_type", "city",
                    "province", "region"), "store_code", ["staging_id"])
    keyed = assign_surrogate_keys(winners, "store_key", ["store_code"])
    return keyed.select(
        "store_key", F.col("store_key").alias("store_id"), "store_code", "store_name",
        "store_type", "city", "province", "region", F.lit(country).alias("country"),
        F.lit("Activa").alias("status"), F.lit(valid_from).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        F.lit(1).alias("version"))


# ---------------------------------------------------------------- batch replay

_REPLAY_ROW = "struct<rank:int,sid:bigint,valid_from:date,valid_to:date,version:int>"


def _replay_state(acc: Column, **changes: Column) -> Column:
    """The fold state with some fields replaced (same field order and types)."""
    fields = {
        "cur_from": ("date", acc["cur_from"]), "cur_version": ("int", acc["cur_version"]),
        "name": ("string", acc["name"]), "sale_price": ("decimal(10,2)", acc["sale_price"]),
        "category": ("string", acc["category"]), "status": ("string", acc["status"]),
        "orig_open": ("boolean", acc["orig_open"]), "orig_to": ("date", acc["orig_to"]),
        "orig_sid": ("bigint", acc["orig_sid"]),
        "rows": (f"array<{_REPLAY_ROW}>", acc["rows"]),
    }
    return F.struct(*[(changes.get(k, v)).cast(t).alias(k) for k, (t, v) in fields.items()])


def _replay_row(rank: Column, sid: Column, valid_from: Column, valid_to: Column,
                version: Column) -> Column:
    return F.struct(rank.alias("rank"), sid.alias("sid"), valid_from.alias("valid_from"),
                    valid_to.cast("date").alias("valid_to"), version.alias("version"))


def _replace_last(rows: Column, **changes: Column) -> Column:
    last = F.element_at(rows, -1)
    new_last = _replay_row(changes.get("rank", last["rank"]), changes.get("sid", last["sid"]),
                           last["valid_from"], changes.get("valid_to", last["valid_to"]),
                           last["version"])
    return F.concat(F.slice(rows, 1, F.size(rows) - 1), F.array(new_last))


def _replay_step(acc: Column, x: Column) -> Column:
    """Apply one batch's winner for a key to the key's fold state."""
    has_current = acc["cur_from"].isNotNull()
    same = F.lit(True)
    for c in PRODUCT_TRACKED:
        same = same & x[c].eqNullSafe(acc[c])
    eff = x["effective"]
    values = {c: x[c] for c in PRODUCT_TRACKED}
    insert_first = _replay_state(
        acc, cur_from=eff, cur_version=F.lit(1), **values,
        rows=F.concat(acc["rows"], F.array(_replay_row(x["rank"], x["sid"], eff,
                                                       F.lit(None), F.lit(1)))))
    day_before = F.date_sub(eff, 1)
    close_and_add = _replay_state(
        acc, cur_from=eff, cur_version=acc["cur_version"] + 1, **values,
        orig_open=F.lit(False),
        orig_to=F.when(acc["orig_open"], day_before).otherwise(acc["orig_to"]),
        rows=F.concat(
            F.when(acc["orig_open"], acc["rows"])
            .otherwise(_replace_last(acc["rows"], valid_to=day_before)),
            F.array(_replay_row(x["rank"], x["sid"], eff, F.lit(None),
                                acc["cur_version"] + 1))))
    overwrite = _replay_state(
        acc, **values,
        orig_sid=F.when(acc["orig_open"], x["sid"]).otherwise(acc["orig_sid"]),
        rows=F.when(acc["orig_open"], acc["rows"])
        .otherwise(_replace_last(acc["rows"], sid=x["sid"])))
    return (F.when(~has_current, insert_first)
            .when(same, _replay_state(acc))
            .when(eff > acc["cur_from"], close_and_add)
            .when(eff == acc["cur_from"], overwrite)
            .otherwise(_replay_state(acc)))


def replay_product_batches(dim: DataFrame, feed: DataFrame,
                           loaded_at: datetime | None = None) -> DataFrame:
    """Apply pending product batches one after another, in batch-id order.

    Equivalent to one :func:`merge_products` per batch (NULL batch last), but
    planned as a single job: each SKU's batch winners are folded in order with
    ``aggregate`` (JVM-side), keeping the key's current version, the versions
    the replay creates and what happens to the original current row. New
    versions then get dense keys in (batch, SKU) order, exactly as successive
    merges would assign them. Only a SKU's own winners meet in one row, one per
    batch that staged it.
    """
    rows = mergeable(feed, "product_feed").withColumn("sku", normalized_code("sku"))
    order = Window.orderBy(F.col("batch_id").asc_nulls_last())
    ranks = (rows.select("batch_id").distinct()
             .withColumn("rank", F.row_number().over(order).cast("int")))
    ranked = rows.join(F.broadcast(ranks), rows["batch_id"].eqNullSafe(ranks["batch_id"])
                       ).drop(ranks["batch_id"])
    picked = ranked.groupBy("sku", "rank").agg(F.max_by(
        F.struct("staging_id", "updated_at", *PRODUCT_ATTRIBUTES),
        F.struct("updated_at", "staging_id")).alias("w"))
    winners = picked.select("sku", "rank", "w.*").withColumns({
        "effective": F.to_date("updated_at"), "list_margin_pct": list_margin_pct()})

    steps = winners.groupBy("sku").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col("effective"), F.col("staging_id").alias("sid"),
        *PRODUCT_TRACKED))).alias("steps"))
    current = _current_versions(dim, PRODUCT_SPEC)
    keyed = steps.join(current, steps["sku"] == current["_bk"], "left")
    start = F.struct(
        F.col("_cur_valid_from").alias("cur_from"), F.col("_cur_version").alias("cur_version"),
        *[F.col(f"_cur_{c}").alias(c) for c in PRODUCT_TRACKED],
        F.col("_cur_product_key").isNotNull().alias("orig_open"),
        F.lit(None).cast("date").alias("orig_to"), F.lit(None).cast("bigint").alias("orig_sid"),
        F.array().cast(f"array<{_REPLAY_ROW}>").alias("rows"))
    folded = keyed.select("sku", F.col("_cur_product_key").alias("orig_key"),
                          F.aggregate("steps", _replay_state(start), _replay_step).alias("s"))
    folded = folded.checkpoint(eager=True)

    attrs = winners.select(F.col("staging_id").alias("_sid"), "sku",
                           *PRODUCT_SPEC.overwrite)
    created = folded.select("sku", F.explode("s.rows").alias("r")).select(
        "sku", "r.*")
    base_key = dim.agg(F.coalesce(F.max("product_key"), F.lit(0)).alias("_max"))
    new_rows = assign_surrogate_keys(created, "product_key", ["rank", "sku"], start=base_key)
    new_rows = new_rows.join(attrs.drop("sku"), new_rows["sid"] == attrs["_sid"])
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at else F.lit(None)
    fixed = {"valid_to": F.col("valid_to"), "is_current": F.col("valid_to").isNull(),
             "created_at": stamp, "updated_at": stamp}
    inserted = new_rows.select(*[
        (fixed[c] if c in fixed else F.col(c) if c in new_rows.columns else F.lit(None))
        .cast(dim.schema[c].dataType).alias(c) for c in dim.columns])

    touched = folded.where(F.col("orig_key").isNotNull() & (
        F.col("s.orig_to").isNotNull() | F.col("s.orig_sid").isNotNull())).select(
        F.col("orig_key").alias("product_key"), F.col("s.orig_to").alias("_to"),
        F.col("s.orig_sid").alias("_sid"))
    touched = touched.join(attrs.drop("sku"), "_sid", "left")
    updated = dim.join(touched.select("product_key", "_to", "_sid",
                                      *[F.col(c).alias(f"_new_{c}")
                                        for c in PRODUCT_SPEC.overwrite]),
                       "product_key", "left")
    columns = []
    for c in dim.columns:
        value = F.col(c)
        if c == "valid_to":
            value = F.coalesce(F.col("_to"), value)
        elif c == "is_current":
            value = F.when(F.col("_to").isNotNull(), F.lit(False)).otherwise(value)
        elif c in PRODUCT_SPEC.overwrite:
            value = F.when(F.col("_sid").isNotNull(), F.col(f"_new_{c}")).otherwise(value)
        elif c == "updated_at" and loaded_at:
            value = F.when(F.col("_to").isNotNull() | F.col("_sid").isNotNull(),
                           stamp).otherwise(value)
        columns.append(value.cast(dim.schema[c].dataType).alias(c))
    return updated.select(*columns).unionByName(inserted)
