"""The twenty datasets behind the five report pages.

Each dataset is a ``kpi_table`` call plus the visual's own shaping: a top-N cut
with ties kept (competition rank), a total row recomputed from base rows, or the
partial last month removed from a trend. Pages 1-4 take all four slicers; page 5
(delivery) takes period and customer state only.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.warehouse import ORDER_MARKS, Warehouse
from marketlens.params import Filters
from marketlens.plans.measures import Settings, kpi_table
from marketlens.functions.rounding import ratio
from marketlens.plans.slicing import Slicer, latest_complete_month_filter


def _top(df: DataFrame, member: str, n: int) -> DataFrame:
    """Members ranked by revenue (equal revenues share a rank); rank <= n kept.

    The rank filter lets Spark keep only the top rows of each task before the
    single-partition ranking step (window group limit).
    """
    rank = F.rank().over(Window.orderBy(F.desc("total_revenue")))
    return (
        df.where(F.col("total_revenue").isNotNull())
        .withColumn("revenue_rank", rank.cast("int"))
        .where(F.col("revenue_rank") <= n)
        .orderBy(F.desc("total_revenue"), F.asc(member))
    )


def _with_total(rows: DataFrame, total: DataFrame, dimension: str) -> DataFrame:
    """Rows plus one total row (dimension NULL, is_total true)."""
    body = rows.withColumn("is_total", F.lit(False))
    total = total.withColumn(dimension, F.lit(None).cast("string")).withColumn("is_total", F.lit(True))
    columns = [dimension, "is_total", *[c for c in rows.columns if c != dimension]]
    return body.select(*columns).unionByName(total.select(*columns))


def _monthly(wh: Warehouse, df: DataFrame) -> DataFrame:
    return latest_complete_month_filter(wh, df).orderBy("year_month")


# Page 1: executive overview


def executive_cards(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Revenue, orders, order value, active customers, on-time rate, month-on-month change."""
    return kpi_table(
        wh,
        ["total_revenue", "total_orders", "average_order_value", "active_customers", "on_time_delivery_rate",
         "revenue_mom_change"],
        [],
        filters,
        settings,
    )


def executive_monthly(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Monthly revenue and orders, without the partial last month."""
    df = kpi_table(wh, ["total_revenue", "total_orders"], ["year_month"], filters, settings)
    return _monthly(wh, df.where(F.col("total_revenue").isNotNull()))


def executive_top_categories(
    wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings(), n: int = 8
) -> DataFrame:
    """The ``n`` categories with the most revenue, ties at the cut kept."""
    df = kpi_table(wh, ["total_revenue"], ["category"], filters, settings)
    return _top(df, "category", n).select("category", "total_revenue", "revenue_rank")


def executive_category_matrix(
    wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()
) -> DataFrame:
    """Revenue, material month-on-month change and share per category, with a total row."""
    measures = ["total_revenue", "revenue_mom_change_material", "category_revenue_share"]
    rows = kpi_table(wh, measures, ["category"], filters, settings).where(F.col("total_revenue").isNotNull())
    total = kpi_table(wh, measures, [], filters, settings)
    return _with_total(rows, total, "category").orderBy(
        F.asc("is_total"),
        F.desc_nulls_last("revenue_mom_change_material"),
        F.desc("total_revenue"),
        F.asc("category"),
    )


# Page 2: category performance


def category_cards(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Revenue, units, order value and freight ratio."""
    return kpi_table(
        wh, ["total_revenue", "units_sold", "average_order_value", "freight_cost_ratio"], [], filters, settings
    )


def category_top_trend(
    wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings(), n: int = 5
) -> DataFrame:
    """Monthly revenue of the ``n`` largest categories of the whole period."""
    top = _top(kpi_table(wh, ["total_revenue"], ["category"], filters, settings), "category", n).select(
        F.col("category").alias("top_category")
    )
    monthly = kpi_table(wh, ["total_revenue"], ["category", "year_month"], filters, settings)
    kept = monthly.where(F.col("total_revenue").isNotNull()).join(
        top, F.col("category").eqNullSafe(F.col("top_category")), "left_semi"
    )
    return latest_complete_month_filter(wh, kept).select("category", "year_month", "total_revenue").orderBy(
        "year_month", "category"
    )


def category_detail(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Revenue, units, orders, order value and share per category, with a total row."""
    measures = ["total_revenue", "units_sold", "total_orders", "average_order_value", "category_revenue_share"]
    rows = kpi_table(wh, measures, ["category"], filters, settings).where(F.col("total_revenue").isNotNull())
    total = kpi_table(wh, measures, [], filters, settings)
    return _with_total(rows, total, "category").orderBy(F.asc("is_total"), F.desc("total_revenue"), F.asc("category"))


def category_freight(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Revenue and freight cost ratio per category."""
    df = kpi_table(wh, ["total_revenue", "freight_cost_ratio"], ["category"], filters, settings)
    return df.where(F.col("total_revenue").isNotNull()).orderBy(F.desc("total_revenue"), F.asc("category"))


# Page 3: customers


def customer_cards(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Active, new and returning customers, repeat rate, revenue per customer, lifetime repeat rate."""
    cards = kpi_table(
        wh,
        ["active_customers", "new_customers", "returning_customers", "repeat_purchase_rate", "revenue_per_customer"],
        [],
        filters,
        settings,
    )
    lifetime = kpi_table(wh, ["repeat_purchase_rate"], [], Filters(period=None), settings).select(
        F.col("repeat_purchase_rate").alias("lifetime_repeat_purchase_rate")
    )
    return cards.crossJoin(lifetime)


def customer_monthly(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Monthly active customers and repeat rate (a repeat falls within the month)."""
    df = kpi_table(wh, ["active_customers", "repeat_purchase_rate"], ["year_month"], filters, settings)
    return _monthly(wh, df.where(F.col("active_customers") > 0))


def customer_top_states(
    wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings(), n: int = 10
) -> DataFrame:
    """The ``n`` customer states with the most revenue, ties at the cut kept."""
    df = kpi_table(wh, ["total_revenue"], ["customer_state"], filters, settings)
    return _top(df, "customer_state", n).select("customer_state", "total_revenue", "revenue_rank")


def customer_region_detail(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Revenue, active customers, revenue per customer and order value per customer state."""
    df = kpi_table(
        wh,
        ["total_revenue", "active_customers", "revenue_per_customer", "average_order_value"],
        ["customer_state"],
        filters,
        settings,
    )
    return df.where(F.col("total_revenue").isNotNull()).orderBy(F.desc("total_revenue"), F.asc("customer_state"))


# Page 4: sellers


def seller_cards(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Selling sellers, top-ten revenue share, average review score, seller-scoped cancellation rate."""
    return kpi_table(
        wh,
        ["total_sellers", "top10_seller_revenue_share", "average_review_score", "seller_cancellation_rate"],
        [],
        filters,
        settings,
    )


def seller_top(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings(), n: int = 15) -> DataFrame:
    """The ``n`` sellers with the most revenue, ties at the cut kept."""
    df = kpi_table(wh, ["total_revenue"], ["seller_id"], filters, settings)
    return _top(df, "seller_id", n).select("seller_id", "total_revenue", "revenue_rank")


def seller_quality(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Per seller with lines: review count, score (shown from the minimum count), delivery days, revenue."""
    df = kpi_table(
        wh,
        ["seller_review_count", "avg_seller_review_score", "avg_seller_delivery_days", "total_revenue",
         "seller_cancellation_rate"],
        ["seller_id"],
        filters,
        settings,
    )
    return df.select(
        "seller_id",
        F.col("seller_review_count").alias("review_count"),
        "avg_seller_review_score",
        "avg_seller_delivery_days",
        "total_revenue",
    ).orderBy("seller_id")


def seller_worst(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Sellers with at least the minimum number of reviews, lowest score first, no row
    limit, plus a total row computed over those sellers only."""
    measures = ["total_revenue", "seller_review_count", "avg_seller_review_score", "seller_late_delivery_rate"]
    rows = kpi_table(wh, measures, ["seller_id", "seller_state"], filters, settings).where(
        F.col("seller_review_count") >= settings.min_reviews
    )
    # Review counts alone say which sellers these are.
    counts = kpi_table(wh, ["seller_review_count"], ["seller_id", "seller_state"], filters, settings)
    qualifying = counts.where(F.col("seller_review_count") >= settings.min_reviews).select("seller_id")
    only_them = replace(
        wh,
        fact_order_items=wh.fact_order_items.join(qualifying, "seller_id", "left_semi"),
        report_lines=wh.report_lines.join(qualifying, "seller_id", "left_semi").drop(*ORDER_MARKS),
    )
    total = kpi_table(only_them, measures, [], filters, settings).withColumn(
        "seller_state", F.lit(None).cast("string")
    )
    return _with_total(rows, total, "seller_id").orderBy(
        F.asc("is_total"), F.asc_nulls_last("avg_seller_review_score"), F.asc("seller_id")
    )


# Page 5: delivery and reviews (period and customer state only)


def delivery_cards(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Average delivery days, on-time and late rates, average review score, review coverage."""
    return kpi_table(
        wh,
        ["average_delivery_days", "on_time_delivery_rate", "late_delivery_rate", "average_review_score",
         "review_coverage"],
        [],
        filters.order_level(),
        settings,
    )


def delivery_monthly(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Monthly average delivery days and on-time rate of delivered orders."""
    df = kpi_table(
        wh, ["average_delivery_days", "on_time_delivery_rate"], ["year_month"], filters.order_level(), settings
    )
    # The on-time rate is NULL exactly when a month has no delivered order.
    return _monthly(wh, df.where(F.col("on_time_delivery_rate").isNotNull()))


def delivery_by_state(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Late delivery rate (late / delivered orders) per customer state, highest first."""
    od = Slicer(wh, filters.order_level()).delivered_orders(["customer_state"])
    per_state = od.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("is_late") == 1).alias("late")
    )
    return per_state.select("customer_state", ratio(F.col("late"), F.col("delivered")).alias("late_delivery_rate")).orderBy(
        F.desc("late_delivery_rate"), F.asc("customer_state")
    )


def delivery_review_cards(wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()) -> DataFrame:
    """Mean review score of on-time versus late delivered orders and the gap."""
    return kpi_table(
        wh,
        ["avg_review_score_on_time", "avg_review_score_late", "late_delivery_review_gap"],
        [],
        filters.order_level(),
        settings,
    )


REPORT_DATASETS = {
    "executive_cards": executive_cards,
    "executive_monthly": executive_monthly,
    "executive_top_categories": executive_top_categories,
    "executive_category_matrix": executive_category_matrix,
    "category_cards": category_cards,
    "category_top_trend": category_top_trend,
    "category_detail": category_detail,
    "category_freight": category_freight,
    "customer_cards": customer_cards,
    "customer_monthly": customer_monthly,
    "customer_top_states": customer_top_states,
    "customer_region_detail": customer_region_detail,
    "seller_cards": seller_cards,
    "seller_top": seller_top,
    "seller_quality": seller_quality,
    "seller_worst": seller_worst,
    "delivery_cards": delivery_cards,
    "delivery_monthly": delivery_monthly,
    "delivery_by_state": delivery_by_state,
    "delivery_review_cards": delivery_review_cards,
}

# Datasets written ordered by month, with their sort columns.
MONTHLY_DATASETS = {
    "executive_monthly": ["year_month"],
    "category_top_trend": ["year_month", "category"],
    "customer_monthly": ["year_month"],
    "delivery_monthly": ["year_month"],
}
