"""Data-quality and reconciliation checks run after each load.

All checks are global or grouped aggregates; the multi-row checks are unions of
one-row aggregates, which Spark runs as one job with one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.rounding import money
from marketlens.operators.staging import StagedTables
from marketlens.operators.warehouse import Warehouse
from marketlens.params import DEFAULT_PERIOD, DELIVERED, Period
from marketlens.sources.raw import RawTables


def _counts(frames: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    rows = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias(label), "row_count") for name, df in frames]
    return reduce(DataFrame.unionByName, rows)


def rejection_counts(staged: StagedTables) -> DataFrame:
    """Rows in each quarantine table; a table with no rows still gives a row."""
    return _counts(
        [
            ("orders_rejected", staged.orders_rejected),
            ("order_items_rejected", staged.order_items_rejected),
            ("reviews_rejected", staged.reviews_rejected),
        ],
        "check_name",
    )


# Report names of the warehouse tables.
WAREHOUSE_LABELS = {
    "dim_date": "Dim_Date",
    "dim_customer": "Dim_Customer",
    "dim_product": "Dim_Product",
    "dim_seller": "Dim_Seller",
    "fact_orders": "Fact_Orders",
    "fact_order_items": "Fact_OrderItems",
    "fact_reviews": "Fact_Reviews",
}


def warehouse_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the seven warehouse tables (repeated rows count)."""
    tables = wh.tables()
    return _counts([(label, tables[name]) for name, label in WAREHOUSE_LABELS.items()], "table_name")


def delivered_revenue(wh: Warehouse) -> DataFrame:
    """Delivered revenue of the whole history, exact."""
    return delivered_price(wh.fact_order_items.select("order_id", "price").join(wh.fact_orders.select("order_id", "order_status"), "order_id"))


def delivered_price(lines: DataFrame) -> DataFrame:
    """The exact sum of the delivered lines' prices, for lines that carry their order's status."""
    total = lines.where(F.col("order_status") == DELIVERED).agg(F.sum("price").alias("t"))
    return total.select(F.col("t").cast("decimal(38,2)").alias("value"))


def revenue_reconciliation(wh: Warehouse) -> DataFrame:
    """Full-history control total of delivered revenue (2 decimals, exact)."""
    return delivered_revenue(wh).select(money(F.col("value")).alias("total_revenue_delivered_orders"))


def customer_key_check(staged: StagedTables, wh: Warehouse) -> DataFrame:
    """Distinct per-order buyer keys against the persons of the customer dimension."""
    ids = staged.stg_customers.agg(F.count_distinct("customer_id").cast("long").alias("distinct_customer_id"))
    people = wh.dim_customer.agg(F.count(F.lit(1)).cast("long").alias("distinct_customer_unique_id"))
    return ids.crossJoin(people)


def duplicate_order_lines(stg_order_items: DataFrame) -> DataFrame:
    """Line keys (order_id, order_item_id) found on two or more staged rows."""
    return (
        stg_order_items.groupBy("order_id", "order_item_id")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .where(F.col("count") > 1)
    )


def missing_category_count(products: DataFrame) -> DataFrame:
    """Raw products whose category name is NULL or blank."""
    name = F.col("product_category_name")
    return products.agg(
        F.count_if(name.isNull() | (F.trim(name) == "")).cast("long").alias("missing_category_count")
    )


def review_coverage_monitor(wh: Warehouse, baseline_pct: float = 99.33) -> DataFrame:
    """All-time review coverage, flagged when the unrounded coverage is below a baseline."""
    from marketlens.plans.business import review_coverage_all_time

    base = review_coverage_all_time(wh)
    baseline = F.lit(str(baseline_pct)).cast("decimal(20,6)")
    below = F.col("reviewed").cast("decimal(38,6)") * F.lit(100) < baseline * F.col("delivered")
    return base.select(
        "reviewed",
        "delivered",
        "coverage_pct",
        F.lit(float(baseline_pct)).alias("baseline_pct"),
        F.when(F.col("delivered") > 0, below).alias("below_baseline"),
    )


# Declared primary keys of the warehouse.
PRIMARY_KEYS = (
    ("dim_date", "date_key"),
    ("dim_customer", "customer_unique_id"),
    ("dim_product", "product_id"),
    ("dim_seller", "seller_id"),
    ("fact_orders", "order_id"),
)


def _key_check(name: str, df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("long").alias("duplicate_keys"),
    ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key"), "null_keys", "duplicate_keys")


def primary_key_check(wh: Warehouse) -> DataFrame:
    """NULL keys and repeated key values of the five declared primary keys."""
    tables = wh.tables()
    return reduce(DataFrame.unionByName, [_key_check(t, tables[t], k) for t, k in PRIMARY_KEYS])


class PrimaryKeyViolation(RuntimeError):
    """A warehouse primary key holds NULLs or repeats."""


def assert_primary_keys(wh: Warehouse) -> DataFrame:
    """Run ``primary_key_check`` and raise when any count is above 0."""
    result = primary_key_check(wh)
    bad = result.where((F.col("null_keys") > 0) | (F.col("duplicate_keys") > 0)).collect()
    if bad:
        raise PrimaryKeyViolation("; ".join(f"{r.table_name}.{r.key}: {r.null_keys} NULL, {r.duplicate_keys} repeated" for r in bad))
    return result


def load_reconciliation(raw: RawTables, staged: StagedTables) -> DataFrame:
    """Raw, staged and rejected row counts per table; the rest is unaccounted."""
    empty = staged.stg_orders.limit(0)
    pairs = [
        ("orders", raw.order_headers, staged.stg_orders, staged.orders_rejected),
        ("order_items", raw.order_items, staged.stg_order_items, staged.order_items_rejected),
        ("customers", raw.customers, staged.stg_customers, empty),
        ("products", raw.products, staged.stg_products, empty),
        ("sellers", raw.sellers, staged.stg_sellers, empty),
        ("reviews", raw.order_reviews, staged.stg_reviews, staged.reviews_rejected),
    ]

    def count(df: DataFrame, name: str) -> Column:
        return df.agg(F.count(F.lit(1)).cast("long").alias(name))

    rows = [
        count(r, "raw").crossJoin(count(s, "staged")).crossJoin(count(x, "rejected")).select(
            F.lit(name).alias("table_name"), "raw", "staged", "rejected"
        )
        for name, r, s, x in pairs
    ]
    return reduce(DataFrame.unionByName, rows).withColumn(
        "unaccounted", F.col("raw") - F.col("staged") - F.col("rejected")
    )


def run_comparison(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Control figures of two loads side by side, matched exactly by check name."""
    p = previous.select(F.col("check_name").alias("metric"), F.col("value").cast("decimal(38,2)").alias("previous"))
    c = current.select(F.col("check_name").alias("metric"), F.col("value").cast("decimal(38,2)").alias("current"))
    joined = p.join(c, "metric", "full")
    return joined.select(
        "metric", "previous", "current", (F.col("current") - F.col("previous")).cast("decimal(38,2)").alias("delta")
    ).orderBy("metric")


def latest_control_figures(kept: DataFrame) -> DataFrame:
    """The figures of the newest load in a table of `loaded_at`, `check_name` and `value`.

    Of a name's repeated rows the greatest value counts.
    """
    newest = kept.agg(F.max("loaded_at").alias("newest"))
    rows = kept.join(F.broadcast(newest), kept["loaded_at"] == newest["newest"])
    return rows.groupBy("check_name").agg(F.max("value").alias("value"))


def kpi_reconciliation(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The business queries against the unrounded report measures on shared figures."""
    from marketlens.params import Filters
    from marketlens.plans import business, reports

    f = Filters(period=period)
    q = (
        business.headline_period(wh, period)
        .crossJoin(business.delivery_headline(wh, period))
        .crossJoin(business.repeat_rate_period(wh, period).select("repeat_purchase_rate_pct"))
    )
    m = (
        reports.executive_cards(wh, f).select(
            F.col("total_revenue").alias("m_total_revenue"),
            F.col("total_orders").alias("m_total_orders"),
            F.col("active_customers").alias("m_active_customers"),
        )
        .crossJoin(reports.category_cards(wh, f).select(F.col("units_sold").alias("m_units_sold")))
        .crossJoin(
            reports.delivery_cards(wh, f).select(
                F.col("average_delivery_days").alias("m_average_delivery_days"),
                (F.col("on_time_delivery_rate") * 100).alias("m_on_time"),
                (F.col("late_delivery_rate") * 100).alias("m_late"),
            )
        )
        .crossJoin(
            reports.customer_cards(wh, f).select((F.col("repeat_purchase_rate") * 100).alias("m_repeat"))
        )
    )
    pairs = [
        ("total_revenue", "total_revenue", "m_total_revenue", 2),
        ("units_sold", "units_sold", "m_units_sold", 0),
        ("total_orders", "total_orders", "m_total_orders", 0),
        ("active_customers", "active_customers", "m_active_customers", 0),
        ("average_delivery_days", "average_delivery_days", "m_average_delivery_days", 1),
        ("on_time_delivery_rate_pct", "on_time_delivery_rate_pct", "m_on_time", 1),
        ("late_delivery_rate_pct", "late_delivery_rate_pct", "m_late", 1),
        ("repeat_purchase_rate_pct", "repeat_purchase_rate_pct", "m_repeat", 2),
    ]
    both = q.crossJoin(m)
    # One pass over the one-row frame: an array of (metric, query, measure) structs.
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(metric).alias("metric"),
                    F.col(qc).cast("double").alias("query_value"),
                    F.col(mc).cast("double").alias("measure_value"),
                    F.round(F.col(mc).cast("double"), k).alias("rounded"),
                )
                for metric, qc, mc, k in pairs
            ]
        )
    ).alias("cell")
    return both.select(cells).select(
        "cell.metric",
        "cell.query_value",
        "cell.measure_value",
        F.col("cell.rounded").eqNullSafe(F.col("cell.query_value")).alias("matches"),
    )
