"""The twenty business queries behind the monthly pack.

Each function takes the warehouse and its parameters and returns a lazy DataFrame.
Figures are rounded last, from exact values (``functions.rounding``). Wherever a
query reports per customer state or per seller, lines are first reduced to person
or seller grain and only then joined to the dimension, so a hot seller or a heavy
buyer contributes one pre-aggregated row per task to the shuffle and the dimension
join runs at dimension size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import in_period, lit_date, shift_back, year_month
from marketlens.functions.rounding import exact_round, money
from marketlens.operators.warehouse import Warehouse
from marketlens.params import (
    CANCELLED_STATUSES,
    DEFAULT_MATERIALITY,
    DEFAULT_MIN_REVIEWS,
    DEFAULT_PERIOD,
    DEFAULT_TOP_SELLERS,
    DELIVERED,
    Filters,
    Period,
)
from marketlens.plans.slicing import Slicer

ALL_TIME = None


def delivered_orders(wh: Warehouse, period: Period | None = ALL_TIME) -> DataFrame:
    """Orders whose status is exactly 'delivered', purchased within ``period``."""
    if wh.views_by_month:
        return Slicer(wh, Filters(period=period)).delivered_orders()
    return wh.fact_orders.where((F.col("order_status") == DELIVERED) & in_period(F.col("purchase_date"), period))


def delivered_lines(wh: Warehouse, period: Period | None = ALL_TIME, order_columns=("purchase_date",)) -> DataFrame:
    """Lines of delivered orders in ``period``, carrying the order's ``order_columns``."""
    if wh.views_by_month:
        lines = Slicer(wh, Filters(period=period)).delivered_lines()
        return lines.select("order_id", "product_id", "seller_id", "customer_unique_id", "price", "freight_value", *order_columns)
    orders = delivered_orders(wh, period).select("order_id", *order_columns)
    return wh.fact_order_items.join(orders, "order_id", "inner")


def _month_end(first_day):
    import calendar

    return first_day.replace(day=calendar.monthrange(first_day.year, first_day.month)[1])


def _in_calendar(wh: Warehouse) -> F.Column:
    # The calendar is one contiguous range, so an inner join to it is a range test.
    return in_period(F.col("purchase_date"), wh.calendar)


def _order_values(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines reduced to order grain: revenue, units and the order's keys."""
    first = [F.first(k).alias(k) for k in keys]
    return lines.groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("units"), *first
    )


def _headline(lines: DataFrame) -> DataFrame:
    orders = _order_values(lines, "customer_unique_id")
    totals = orders.agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )
    return totals.select(
        money(F.col("revenue")).alias("total_revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units_sold"),
        F.col("orders").cast("long").alias("total_orders"),
        exact_round(F.col("revenue"), F.col("orders"), 2, num_scale=2).alias("average_order_value"),
        F.col("customers").cast("long").alias("active_customers"),
    )


def headline_all_time(wh: Warehouse) -> DataFrame:
    """Full-history delivered revenue, units, orders, order value and active customers."""
    return _headline(delivered_lines(wh, ALL_TIME, ()))


def headline_period(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The headline figures for orders purchased within ``period``."""
    return _headline(delivered_lines(wh, period, ()))


def monthly_revenue_trend(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly revenue, orders, order value and change on the previous month with sales.

    The change is computed over full history first and the period applied after it,
    so the first month of the period still compares with the month before.
    """
    lines = delivered_lines(wh).where(_in_calendar(wh))
    orders = _order_values(lines, "purchase_date")
    months = orders.groupBy(year_month(F.col("purchase_date")).alias("year_month")).agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_date").alias("first_sale"),
    )
    # One row per month: a single ordered window over a few hundred rows.
    prior = F.lag("revenue").over(Window.orderBy("year_month"))
    trend = months.withColumn("prior", prior).where(in_period(F.col("first_sale"), period))
    return trend.select(
        "year_month",
        money(F.col("revenue")).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
        exact_round(F.col("revenue"), F.col("orders"), 2, num_scale=2).alias("average_order_value"),
        exact_round(F.col("revenue") - F.col("prior"), F.col("prior"), 1, num_scale=2, den_scale=2, multiplier=100).alias(
            "revenue_mom_pct"
        ),
    ).orderBy("year_month")


def _with_category(lines: DataFrame, wh: Warehouse) -> DataFrame:
    return lines.join(wh.dim_product.select("product_id", "category"), "product_id", "inner")


def category_mix(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue, units, orders, order value, share and freight ratio per category."""
    lines = _with_category(delivered_lines(wh, period, ()), wh)
    cats = lines.groupBy("category").agg(
        F.sum("price").alias("revenue"),
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("freight_value").alias("freight"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        cats.withColumn("_total", total)
        .select(
            "category",
            money(F.col("revenue")).alias("revenue"),
            F.col("units").cast("long").alias("units_sold"),
            F.col("orders").cast("long").alias("orders"),
            exact_round(F.col("revenue"), F.col("orders"), 2, num_scale=2).alias("average_order_value"),
            exact_round(F.col("revenue"), F.col("_total"), 1, num_scale=2, den_scale=2, multiplier=100).alias(
                "revenue_share_pct"
            ),
            exact_round(F.col("freight"), F.col("revenue"), 1, num_scale=2, den_scale=2, multiplier=100).alias(
                "freight_cost_ratio_pct"
            ),
            F.col("revenue").alias("_revenue"),
        )
        .orderBy(F.desc("_revenue"), F.asc("category"))
        .drop("_revenue")
    )


def _current_and_prior(lines: DataFrame, period: Period) -> tuple[F.Column, F.Column, F.Column]:
    prior = shift_back(period, 1)
    d = F.col("purchase_date")
    scan = d.between(lit_date(prior.start), lit_date(period.end))
    cur = F.sum(F.when(in_period(d, period), F.col("price"))).alias("cur")
    prev = F.sum(F.when(in_period(d, prior), F.col("price"))).alias("prev")
    return scan, cur, prev


def _with_month_before(period: Period) -> Period:
    return Period(shift_back(period, 1).start, period.end)


def category_mom_material(
    wh: Warehouse, period: Period = DEFAULT_PERIOD, materiality: float = DEFAULT_MATERIALITY
) -> DataFrame:
    """Category revenue against the period shifted back a month, change shown only
    for material categories; one scan with two conditional sums."""
    lines = _with_category(delivered_lines(wh, _with_month_before(period)), wh)
    scan, cur, prev = _current_and_prior(lines, period)
    cats = lines.where(scan).groupBy("category").agg(cur, prev).where(F.col("cur").isNotNull())
    change = exact_round(F.col("cur") - F.col("prev"), F.col("prev"), 1, num_scale=2, den_scale=2, multiplier=100)
    unrounded = (F.col("cur") - F.col("prev")).cast("double") / F.col("prev").cast("double")
    material = F.col("cur") >= F.lit(materiality)
    total = F.sum("cur").over(Window.partitionBy())
    return (
        cats.withColumn("_total", total)
        .withColumn("_change", F.when(material & (F.col("prev") != 0), unrounded))
        .select(
            "category",
            money(F.col("cur")).alias("revenue"),
            F.when(material, change).alias("revenue_mom_pct_material"),
            exact_round(F.col("cur"), F.col("_total"), 1, num_scale=2, den_scale=2, multiplier=100).alias(
                "revenue_share_pct"
            ),
            "_change",
            F.col("cur").alias("_cur"),
        )
        .orderBy(F.desc_nulls_last("_change"), F.desc("_cur"), F.asc("category"))
        .drop("_change", "_cur")
    )


def category_mom_total(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The total row of the category change table (no threshold, share 100)."""
    lines = delivered_lines(wh, _with_month_before(period))
    scan, cur, prev = _current_and_prior(lines, period)
    totals = lines.where(scan).agg(cur, prev)
    return totals.select(
        F.lit("Total").alias("category"),
        money(F.col("cur")).alias("revenue"),
        exact_round(F.col("cur") - F.col("prev"), F.col("prev"), 1, num_scale=2, den_scale=2, multiplier=100).alias(
            "revenue_mom_pct_material"
        ),
        F.lit(100.0).alias("revenue_share_pct"),
    )


def _delivered_order_buyers(wh: Warehouse, period: Period | None) -> DataFrame:
    """Delivered orders in ``period`` that have at least one line: (order_id, person)."""
    if wh.views_by_month:
        return delivered_lines(wh, period).select("order_id", "customer_unique_id", "purchase_date").distinct()
    orders = delivered_orders(wh, period).select("order_id", "customer_unique_id", "purchase_date")
    with_lines = wh.fact_order_items.select("order_id")
    return orders.join(with_lines, "order_id", "left_semi")


def _repeat_rate(wh: Warehouse, period: Period | None) -> DataFrame:
    per_person = _delivered_order_buyers(wh, period).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    totals = per_person.agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("orders") > 1).alias("repeat")
    )
    return totals.select(
        F.col("active").cast("long").alias("active_customers"),
        F.col("repeat").cast("long").alias("repeat_customers"),
        exact_round(F.col("repeat"), F.col("active"), 2, multiplier=100).alias("repeat_purchase_rate_pct"),
    )


def repeat_rate_lifetime(wh: Warehouse) -> DataFrame:
    """Share of active customers with more than one delivered order, all dates."""
    return _repeat_rate(wh, ALL_TIME)


def repeat_rate_period(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Share of active customers with more than one delivered order inside ``period``."""
    return _repeat_rate(wh, period)


def new_vs_returning(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Active customers of the period split by whether their first delivered purchase
    (global, from the customer dimension) lies inside the period."""
    active = _delivered_order_buyers(wh, period).select("customer_unique_id").distinct()
    people = active.join(wh.dim_customer.select("customer_unique_id", "first_order_date"), "customer_unique_id")
    totals = people.agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(in_period(F.col("first_order_date"), period)).alias("new"),
    )
    return totals.select(
        F.col("active").cast("long").alias("active_customers"),
        F.col("new").cast("long").alias("new_customers"),
        (F.col("active") - F.col("new")).cast("long").alias("returning_customers"),
    )


def new_vs_returning_monthly(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per month of the period, buyers whose first delivered purchase fell in that month
    against the rest; a person counts once per month they buy in."""
    buyers = _delivered_order_buyers(wh, period).where(_in_calendar(wh))
    pairs = buyers.select(year_month(F.col("purchase_date")).alias("year_month"), "customer_unique_id").distinct()
    people = pairs.join(wh.dim_customer.select("customer_unique_id", "first_order_date"), "customer_unique_id")
    months = people.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(year_month(F.col("first_order_date")) == F.col("year_month")).alias("new"),
    )
    return months.select(
        "year_month",
        F.col("active").cast("long").alias("active_customers"),
        F.col("new").cast("long").alias("new_customers"),
        (F.col("active") - F.col("new")).cast("long").alias("returning_customers"),
    ).orderBy("year_month")


def _person_state(wh: Warehouse) -> DataFrame:
    return wh.dim_customer.select(
        "customer_unique_id", F.col("most_recent_customer_state").alias("customer_state")
    )


def revenue_by_customer_state(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue, active customers, revenue per customer and order value by the buyer's
    most recent state. Lines are reduced to person grain before the dimension join;
    an order belongs to one person, so distinct orders per state add up."""
    lines = delivered_lines(wh, period, ())
    per_person = lines.groupBy("customer_unique_id").agg(
        F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    states = per_person.join(_person_state(wh), "customer_unique_id").groupBy("customer_state").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders")
    )
    return (
        states.select(
            "customer_state",
            money(F.col("revenue")).alias("revenue"),
            F.col("active").cast("long").alias("active_customers"),
            exact_round(F.col("revenue"), F.col("active"), 2, num_scale=2).alias("revenue_per_customer"),
            exact_round(F.col("revenue"), F.col("orders"), 2, num_scale=2).alias("average_order_value"),
            F.col("revenue").alias("_revenue"),
        )
        .orderBy(F.desc("_revenue"), F.asc("customer_state"))
        .drop("_revenue")
    )


def _seller_revenue(wh: Warehouse, period: Period | None) -> DataFrame:
    return delivered_lines(wh, period, ()).groupBy("seller_id").agg(
        F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def seller_concentration(wh: Warehouse, period: Period = DEFAULT_PERIOD, n: int = DEFAULT_TOP_SELLERS) -> DataFrame:
    """Selling sellers in the period and the revenue share of the ``n`` largest.

    The top ``n`` come from a distributed top-k (``TakeOrderedAndProject``); ties at
    the cut do not change the sum.
    """
    sellers = delivered_lines(wh, period, ()).groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    totals = sellers.agg(F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("revenue"))
    top = sellers.orderBy(F.desc("revenue"), F.asc("seller_id")).limit(n).agg(F.sum("revenue").alias("top"))
    return totals.crossJoin(top).select(
        F.col("sellers").cast("long").alias("total_sellers"),
        exact_round(F.col("top"), F.col("revenue"), 1, num_scale=2, den_scale=2, multiplier=100).alias(
            "top_10_seller_revenue_share_pct"
        ),
    )


def top_sellers(wh: Warehouse, period: Period = DEFAULT_PERIOD, n: int = 15) -> DataFrame:
    """The ``n`` sellers with the most delivered revenue (ties by seller id)."""
    sellers = _seller_revenue(wh, period).join(wh.dim_seller.select("seller_id", "seller_state"), "seller_id")
    return (
        sellers.orderBy(F.desc("revenue"), F.asc("seller_id"))
        .limit(n)
        .select(
            "seller_id",
            "seller_state",
            money(F.col("revenue")).alias("revenue"),
            F.col("orders").cast("long").alias("orders"),
            F.col("revenue").alias("_revenue"),
        )
        .orderBy(F.desc("_revenue"), F.asc("seller_id"))
        .drop("_revenue")
    )


def seller_scorecard(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per seller: review count and mean over every status, late rate over delivered
    orders and delivered revenue (0 when none), unrounded.

    Seller-orders are the distinct (seller, order) pairs of the period, so an order
    counts once for each of its sellers. The three aggregates are reduced to seller
    grain separately and joined at seller grain.
    """
    orders = wh.fact_orders.where(in_period(F.col("purchase_date"), period)).select(
        "order_id", "order_status", "is_late"
    )
    # Restrict the lines to the period's orders first, then de-duplicate (seller, order):
    # the distinct runs on the join's order_id partitioning over the period only.
    seller_orders = (
        wh.fact_order_items.select("seller_id", "order_id")
        .join(orders, "order_id")
        .select("seller_id", "order_id", "order_status", "is_late")
        .distinct()
    )
    reviews = (
        seller_orders.select("seller_id", "order_id")
        .join(wh.fact_reviews.select("order_id", "review_id", "review_score"), "order_id")
        .groupBy("seller_id")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_rows"),
        )
    )
    delivery = (
        seller_orders.where(F.col("order_status") == DELIVERED)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("is_late") == 1).alias("late"))
    )
    revenue = _seller_revenue(wh, period).select("seller_id", "revenue")
    return (
        reviews.join(delivery, "seller_id", "left")
        .join(revenue, "seller_id", "left")
        .join(wh.dim_seller.select("seller_id", "seller_state"), "seller_id")
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")))
        .withColumn("avg_score", F.col("score_sum") / F.col("score_rows"))
    )


def _scorecard_output(card: DataFrame) -> DataFrame:
    return card.select(
        "seller_id",
        "seller_state",
        money(F.col("revenue")).alias("revenue"),
        F.col("review_count").cast("long").alias("review_count"),
        exact_round(F.col("score_sum"), F.col("score_rows"), 2).alias("avg_review_score"),
        exact_round(F.col("late"), F.col("delivered"), 1, multiplier=100).alias("late_delivery_rate_pct"),
    )


def worst_sellers(
    wh: Warehouse, period: Period = DEFAULT_PERIOD, min_reviews: int = DEFAULT_MIN_REVIEWS, n: int = 20
) -> DataFrame:
    """The ``n`` lowest-rated sellers with at least ``min_reviews`` reviews."""
    card = seller_scorecard(wh, period).where(F.col("review_count") >= min_reviews)
    worst = card.orderBy(F.asc("avg_score"), F.asc("seller_id")).limit(n)
    return _scorecard_output(worst.orderBy(F.asc("avg_score"), F.asc("seller_id")))


def cancellation_rates(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Cancelled share of the period's orders, over all orders and over orders with lines."""
    if wh.views_by_month:
        selected = Slicer(wh, Filters(period=period))
        orders, lines = selected.orders().select("order_id", "order_status"), selected.lines().select("order_id")
    else:
        orders = wh.fact_orders.where(in_period(F.col("purchase_date"), period)).select("order_id", "order_status")
        # Semi join first, so only the period's lines are de-duplicated, on the same
        # order_id partitioning as the final join.
        lines = wh.fact_order_items.select("order_id").join(orders.select("order_id"), "order_id", "left_semi")
    with_lines = lines.distinct().withColumn("_has_lines", F.lit(True))
    flagged = orders.join(with_lines, "order_id", "left")
    cancelled = F.col("order_status").isin(*CANCELLED_STATUSES)
    has_lines = F.col("_has_lines").isNotNull()
    totals = flagged.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(has_lines).alias("with_lines"),
        F.count_if(cancelled & has_lines).alias("cancelled_with_lines"),
    )
    return totals.select(
        exact_round(F.col("cancelled"), F.col("all"), 1, multiplier=100).alias("marketplace_cancellation_rate_pct"),
        exact_round(F.col("cancelled_with_lines"), F.col("with_lines"), 1, multiplier=100).alias(
            "seller_scoped_cancellation_rate_pct"
        ),
    )


def _delivery_figures(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_rows"),
        F.count_if(F.col("is_late") == 0).alias("on_time"),
        F.count_if(F.col("is_late") == 1).alias("late"),
    )


def delivery_headline(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Average delivery days, on-time and late rates and the average review score of
    the period's delivered orders. Orders and reviews are aggregated separately and
    combined as two one-row frames, so reviews never multiply order figures."""
    orders = delivered_orders(wh, period)
    figures = _delivery_figures(orders)
    reviews = (
        wh.fact_reviews.select("order_id", "review_score")
        .join(orders.select("order_id"), "order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_rows"))
    )
    return figures.crossJoin(reviews).select(
        exact_round(F.col("days_sum"), F.col("days_rows"), 1).alias("average_delivery_days"),
        exact_round(F.col("on_time"), F.col("delivered"), 1, multiplier=100).alias("on_time_delivery_rate_pct"),
        exact_round(F.col("late"), F.col("delivered"), 1, multiplier=100).alias("late_delivery_rate_pct"),
        exact_round(F.col("score_sum"), F.col("score_rows"), 2).alias("average_review_score"),
    )


def review_gap(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Review counts and mean scores of on-time versus late delivered orders, and the
    gap between the unrounded means (rounded once, after subtracting)."""
    orders = delivered_orders(wh, period).select("order_id", "is_late")
    rows = wh.fact_reviews.select("order_id", "review_score").join(orders, "order_id")
    on_time, late = F.col("is_late") == 0, F.col("is_late") == 1
    t = rows.agg(
        F.count_if(on_time).alias("c0"),
        F.sum(F.when(on_time, F.col("review_score"))).alias("s0"),
        F.count_if(late).alias("c1"),
        F.sum(F.when(late, F.col("review_score"))).alias("s1"),
    )
    c0, s0, c1, s1 = (F.col(c).cast("decimal(38,0)") for c in ("c0", "s0", "c1", "s1"))
    return t.select(
        F.col("c0").cast("long").alias("on_time_reviews"),
        exact_round(F.col("s0"), F.col("c0"), 2).alias("avg_review_score_on_time"),
        F.col("c1").cast("long").alias("late_reviews"),
        exact_round(F.col("s1"), F.col("c1"), 2).alias("avg_review_score_late"),
        exact_round(s0 * c1 - s1 * c0, c0 * c1, 2).alias("late_delivery_review_gap"),
    )


def review_coverage_all_time(wh: Warehouse) -> DataFrame:
    """Share of all delivered orders (with or without lines) that have a review."""
    orders = delivered_orders(wh).select("order_id")
    reviewed = wh.fact_reviews.select("order_id").distinct().withColumn("_reviewed", F.lit(True))
    totals = orders.join(reviewed, "order_id", "left").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("_reviewed").isNotNull()).alias("reviewed")
    )
    return totals.select(
        F.col("reviewed").cast("long").alias("reviewed"),
        F.col("delivered").cast("long").alias("delivered"),
        exact_round(F.col("reviewed"), F.col("delivered"), 2, multiplier=100).alias("coverage_pct"),
    )


def late_rate_by_state(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Delivered orders, average delivery days and late rate by the buyer's most recent
    state; orders are reduced to person grain before the dimension join."""
    per_person = delivered_orders(wh, period).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_rows"),
        F.count_if(F.col("is_late") == 1).alias("late"),
    )
    states = per_person.join(_person_state(wh), "customer_unique_id").groupBy("customer_state").agg(
        *[F.sum(c).alias(c) for c in ("delivered", "days_sum", "days_rows", "late")]
    )
    out = states.select(
        "customer_state",
        F.col("delivered").cast("long").alias("delivered_orders"),
        exact_round(F.col("days_sum"), F.col("days_rows"), 1).alias("average_delivery_days"),
        exact_round(F.col("late"), F.col("delivered"), 1, multiplier=100).alias("late_delivery_rate_pct"),
    )
    return out.orderBy(F.desc("late_delivery_rate_pct"), F.asc("customer_state"))


def monthly_delivery_trend(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly delivered orders, average delivery days and on-time rate."""
    orders = delivered_orders(wh, period).where(_in_calendar(wh))
    months = orders.groupBy(year_month(F.col("purchase_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_rows"),
        F.count_if(F.col("is_late") == 0).alias("on_time"),
    )
    return months.select(
        "year_month",
        F.col("delivered").cast("long").alias("delivered_orders"),
        exact_round(F.col("days_sum"), F.col("days_rows"), 1).alias("average_delivery_days"),
        exact_round(F.col("on_time"), F.col("delivered"), 1, multiplier=100).alias("on_time_delivery_rate_pct"),
    ).orderBy("year_month")
