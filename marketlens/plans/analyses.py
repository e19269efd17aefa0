"""Follow-up analyses beside the monthly pack: order-value median, rolling and
segmented repeat rates, seller watchlist and delivery rates, the review gap within
matched strata, year-on-year growth by state, monthly cancellation and coverage,
retention by cohort, delivery promises per route, and what drives sellers' scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.functions.dates import lit_date, year_month
from marketlens.functions.rounding import exact_round, money, ratio
from marketlens.operators.warehouse import Warehouse
from marketlens.params import CANCELLED_STATUSES, DEFAULT_MIN_REVIEWS, DEFAULT_PERIOD, DELIVERED, Filters, Period
from marketlens.plans import business
from marketlens.plans.measures import Settings, kpi_table
from marketlens.plans.slicing import Slicer


def median_order_value(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Number of delivered orders, mean and exact median order value under the slicers.

    Order value is the sum of the order's delivered lines that pass the slicers. The
    median is the middle value, or the mean of the two middle values.
    """
    return mean_and_median(Slicer(wh, filters).delivered_lines().groupBy("order_id").agg(F.sum("price").alias("value")))


def mean_and_median(orders: DataFrame) -> DataFrame:
    """Number, mean and exact median of a decimal column ``value``.

    Orders are counted per value and per whole currency unit; only the units that hold the
    middle ranks are then looked at value by value, so equal values are never sorted.
    """
    values = orders.groupBy("value").agg(F.count("*").alias("n")).withColumn("unit", F.floor("value"))
    units = values.groupBy("unit").agg(F.sum("n").alias("n"), F.sum(F.col("value") * F.col("n")).alias("total"))
    rows, everything = F.sum("n").over(Window.partitionBy()), Window.orderBy("unit")
    middle = F.filter(F.array(F.floor((rows + 1) / 2), F.floor(rows / 2) + 1), lambda r: (r > F.col("before")) & (r <= F.col("before") + F.col("n")))
    ranked = units.withColumn("before", F.sum("n").over(everything) - F.col("n")).select("unit", "before", middle.alias("ranks")).where("size(ranks) > 0")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("unit").orderBy("value"))
    found = (
        values.join(F.broadcast(ranked), "unit")  # two units at most
        .select("value", (upto - F.col("n")).alias("below"), upto.alias("upto"), "ranks")
        .withColumn("rank", F.explode("ranks"))
        .where("rank > below and rank <= upto")
        .agg(F.avg("value").cast("double").alias("median_order_value"))
    )
    totals = units.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), F.sum("total").alias("total"))
    mean = F.try_divide(F.col("total").cast("double"), F.col("orders"))
    return totals.crossJoin(found).select("orders", mean.alias("mean_order_value"), "median_order_value")


def rolling_repeat_rate(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Twelve-month rolling repeat rate, one row per month of the period.

    Each delivered order with lines is copied to the (at most twelve) window ends it
    belongs to, then counted per (window end, person): the work grows twelvefold
    with the orders, never with the square of anything.
    """
    first_month = period.start.replace(day=1)
    last_month = period.end.replace(day=1)
    lower = business.shift_back(Period(first_month, first_month), 11).start
    orders = business._delivered_order_buyers(wh, Period(lower, business._month_end(last_month)))
    month = F.trunc("purchase_date", "month")
    ends = F.sequence(month, F.add_months(month, 11), F.expr("interval 1 month"))
    exploded = orders.select("order_id", "customer_unique_id", F.explode(ends).alias("window_end")).where(
        F.col("window_end").between(lit_date(first_month), lit_date(last_month))
    )
    per_person = exploded.groupBy("window_end", "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    months = per_person.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("orders") > 1).alias("repeat")
    )
    calendar = (
        wh.fact_orders.sparkSession.range(1)
        .select(F.explode(F.sequence(lit_date(first_month), lit_date(last_month), F.expr("interval 1 month"))).alias("window_end"))
    )
    return (
        calendar.join(months, "window_end", "left")
        .select(
            year_month(F.col("window_end")).alias("year_month"),
            F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active_customers"),
            F.coalesce(F.col("repeat"), F.lit(0)).cast("long").alias("repeat_customers"),
            ratio(F.col("repeat"), F.col("active")).alias("repeat_purchase_rate"),
        )
        .orderBy("year_month")
    )


def new_customer_trend(wh: Warehouse, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly new and returning customers without the data set's first month, in
    which every buyer is necessarily new."""
    monthly = business.new_vs_returning_monthly(wh, period)
    first = wh.dim_customer.agg(year_month(F.min("first_order_date")).alias("_first_month"))
    return (
        monthly.crossJoin(first)
        .where(F.col("_first_month").isNull() | (F.col("year_month") != F.col("_first_month")))
        .drop("_first_month")
        .orderBy("year_month")
    )


def _repeat_by(lines: DataFrame, key: str) -> DataFrame:
    per_person = lines.groupBy(key, "customer_unique_id").agg(F.count_distinct("order_id").alias("orders"))
    return per_person.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.count_if(F.col("orders") > 1).cast("long").alias("repeat_customers"),
    ).withColumn("repeat_purchase_rate", ratio(F.col("repeat_customers"), F.col("active_customers")))


def repeat_rate_by_category(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Repeat rate of each category's buyers: more than one delivered order containing it."""
    lines = Slicer(wh, filters).delivered_lines(["category"])
    return _repeat_by(lines, "category").orderBy(F.desc("active_customers"), F.asc("category"))


# Order value bands (lower bounds, currency units) for the price-band analysis.
DEFAULT_PRICE_BANDS = (0, 50, 100, 200, 500, 1000)


def price_band(value: Column, bands: tuple[float, ...]) -> tuple[Column, Column]:
    """The label and the lower edge of the band that an order value falls in."""
    edges = sorted(bands)
    band = F.lit(None).cast("string")
    lower = F.lit(None).cast("double")
    for i, lo in enumerate(edges):
        label = f"{lo}+" if i == len(edges) - 1 else f"{lo}-{edges[i + 1]}"
        hit = value >= F.lit(lo)
        band = F.when(hit, F.lit(label)).otherwise(band)
        lower = F.when(hit, F.lit(float(lo))).otherwise(lower)
    return band, lower


def repeat_rate_by_price_band(
    wh: Warehouse, filters: Filters = Filters(), bands: tuple[float, ...] = DEFAULT_PRICE_BANDS
) -> DataFrame:
    """Repeat rate per order-value band: a buyer repeats in a band with more than one
    delivered order whose value (sum of its delivered lines) falls in it."""
    lines = Slicer(wh, filters).delivered_lines()
    orders = lines.groupBy("order_id").agg(
        F.sum("price").alias("order_value"), F.first("customer_unique_id").alias("customer_unique_id")
    )
    band, lower = price_band(F.col("order_value"), bands)
    banded = orders.select("order_id", "customer_unique_id", "order_value", band.alias("price_band"), lower.alias("_lo"))
    per_band = _repeat_by(banded, "price_band")
    stats = banded.groupBy("price_band").agg(
        F.min("_lo").alias("band_lower"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        ratio(F.sum("order_value"), F.count(F.lit(1))).alias("mean_order_value"),
    )
    return per_band.join(stats, "price_band").select(
        "price_band", "band_lower", "orders", "mean_order_value", "active_customers", "repeat_customers",
        "repeat_purchase_rate",
    ).orderBy("band_lower")


def seller_watchlist(
    wh: Warehouse, threshold: float, period: Period = DEFAULT_PERIOD, min_reviews: int = DEFAULT_MIN_REVIEWS
) -> DataFrame:
    """Every seller with enough reviews whose mean score is below ``threshold``."""
    card = business.seller_scorecard(wh, period).where(
        (F.col("review_count") >= min_reviews) & (F.col("avg_score") < F.lit(threshold))
    )
    return business._scorecard_output(card.orderBy(F.asc("avg_score"), F.asc("seller_id")))


def review_gap_matched(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Review gap between on-time and late deliveries within matched strata.

    A stratum is (seller, category, customer state). Review rows of delivered orders
    in the slicers are attached to every stratum the order's lines fall in; within
    each stratum holding both on-time and late reviews the gap of means is taken,
    and the strata are combined weighted by their review rows. The unmatched gap
    over the same review rows is given beside it.
    """
    s = Slicer(wh, filters)
    strata = s.delivered_lines(["category", "customer_state"]).select(
        "order_id", "is_late", "seller_id", "category", "customer_state"
    ).distinct()
    reviews = wh.fact_reviews.select("order_id", "review_score")
    rows = strata.join(reviews, "order_id")
    on_time, late = F.col("is_late") == 0, F.col("is_late") == 1
    per_stratum = rows.groupBy("seller_id", "category", "customer_state").agg(
        F.avg(F.when(on_time, F.col("review_score"))).alias("m0"),
        F.avg(F.when(late, F.col("review_score"))).alias("m1"),
        F.count(F.lit(1)).alias("w"),
    )
    matched = per_stratum.where(F.col("m0").isNotNull() & F.col("m1").isNotNull()).agg(
        F.count(F.lit(1)).cast("long").alias("matched_strata"),
        F.sum("w").cast("long").alias("matched_reviews"),
        (F.sum((F.col("m0") - F.col("m1")) * F.col("w")) / F.sum("w")).alias("weighted_gap"),
    )
    orders = strata.select("order_id", "is_late").distinct()
    overall = orders.join(reviews, "order_id").agg(
        F.count(F.lit(1)).cast("long").alias("review_rows"),
        (F.avg(F.when(on_time, F.col("review_score"))) - F.avg(F.when(late, F.col("review_score")))).alias(
            "unmatched_gap"
        ),
    )
    all_strata = per_stratum.agg(F.count(F.lit(1)).cast("long").alias("strata"))
    return all_strata.crossJoin(matched).crossJoin(overall).select(
        "strata", "matched_strata", "matched_reviews", "review_rows", "weighted_gap", "unmatched_gap"
    )


def revenue_yoy_by_month_state(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Monthly revenue by customer state beside the revenue of the calendar month one
    and twelve months earlier, and both growth rates.

    Prior months are read from all delivered lines whatever the period (the other
    slicers stay). Everything happens at (month, state) grain: monthly revenue is
    computed once and copied forward by one and by twelve months, so no range join is
    needed; a cell with prior revenue only shows a change of -1.
    """
    s = Slicer(wh, filters)
    period = s.period
    first, last = period.start.strftime("%Y-%m"), period.end.strftime("%Y-%m")
    keys = ["year_month", "customer_state"]
    current = s.delivered_lines(keys).groupBy(*keys).agg(F.sum("price").alias("cur"))
    history = s.delivered_lines(keys, filters.without("period")).groupBy(*keys).agg(F.sum("price").alias("rev"))

    def moved(months: int, name: str) -> DataFrame:
        month = F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), months)
        return history.select(year_month(month).alias("year_month"), "customer_state", F.col("rev").alias(name))

    cells = (
        current.unionByName(moved(1, "prev_month"), allowMissingColumns=True)
        .unionByName(moved(12, "prev_year"), allowMissingColumns=True)
        .where(F.col("year_month").between(first, last))
        .groupBy(*keys)
        .agg(F.sum("cur").alias("cur"), F.sum("prev_month").alias("pm"), F.sum("prev_year").alias("py"))
    )
    cur = F.coalesce(F.col("cur"), F.lit(0))
    return cells.select(
        "year_month",
        "customer_state",
        money(F.col("cur")).alias("total_revenue"),
        money(F.col("pm")).alias("revenue_previous_month"),
        ratio(cur - F.col("pm"), F.col("pm")).alias("revenue_mom_change"),
        money(F.col("py")).alias("revenue_previous_year"),
        ratio(cur - F.col("py"), F.col("py")).alias("revenue_yoy_change"),
    ).orderBy("year_month", "customer_state")


def customer_frequency_by_state(
    wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()
) -> DataFrame:
    """Active and repeat customers, repeat rate, orders and revenue per customer by state."""
    df = kpi_table(
        wh,
        ["active_customers", "repeat_customers", "repeat_purchase_rate", "orders_per_customer",
         "revenue_per_customer"],
        ["customer_state"],
        filters,
        settings,
    )
    return df.where(F.col("active_customers") > 0).orderBy(F.desc("active_customers"), F.asc("customer_state"))


def cancellation_rate_monthly(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Monthly cancellation rate over all orders and over orders that have lines."""
    s = Slicer(wh, filters)
    cancelled = F.col("order_status").isin(*CANCELLED_STATUSES)
    orders = s.orders(["year_month"]).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("all_orders"), F.count_if(cancelled).alias("cancelled")
    )
    bridged = s.bridge(["year_month"]).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("bridged_orders"), F.count_if(cancelled).alias("bridged_cancelled")
    )
    return (
        orders.join(bridged, "year_month", "left")
        .select(
            "year_month",
            F.col("all_orders").cast("long").alias("all_orders"),
            ratio(F.col("cancelled"), F.col("all_orders")).alias("cancellation_rate"),
            F.coalesce(F.col("bridged_orders"), F.lit(0)).cast("long").alias("bridged_orders"),
            ratio(F.col("bridged_cancelled"), F.col("bridged_orders")).alias("seller_cancellation_rate"),
        )
        .orderBy("year_month")
    )


def review_coverage_by_category(
    wh: Warehouse, filters: Filters = Filters(), settings: Settings = Settings()
) -> DataFrame:
    """Per category: delivered orders with lines in it, how many were reviewed, coverage."""
    df = kpi_table(wh, ["total_orders", "reviewed_orders", "review_coverage"], ["category"], filters, settings)
    return df.where(F.col("total_orders") > 0).orderBy(F.desc("total_orders"), F.asc("category"))


def seller_delivery_rates(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    """Per seller: orders carried, delivered orders, delivery days, late and cancellation rates."""
    b = Slicer(wh, filters).bridge(["seller_id"])
    delivered = F.col("order_status") == DELIVERED
    per_seller = b.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("delivery_days"))).alias("days_sum"),
        F.count(F.when(delivered, F.col("delivery_days"))).alias("days_rows"),
        F.count_if(delivered & (F.col("is_late") == 1)).alias("late"),
        F.count_if(F.col("order_status").isin(*CANCELLED_STATUSES)).alias("cancelled"),
    )
    return per_seller.select(
        "seller_id",
        F.col("orders").cast("long").alias("orders"),
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        ratio(F.col("days_sum"), F.col("days_rows")).alias("avg_seller_delivery_days"),
        ratio(F.col("late"), F.col("delivered_orders")).alias("seller_late_delivery_rate"),
        ratio(F.col("cancelled"), F.col("orders")).alias("seller_cancellation_rate"),
    ).orderBy("seller_id")


def retention_cohorts(wh: Warehouse) -> DataFrame:
    """How many of each month's new customers buy again, by months since their first order.

    Buyers are reduced to one row per month with orders, so the running count of a heavy
    buyer's orders stays short. Cohorts are followed up to the last complete month.
    """
    month = F.trunc("purchase_date", "month").alias("month")
    orders = business.delivered_lines(wh).select("order_id", "customer_unique_id", month).distinct()
    bought = orders.groupBy("customer_unique_id", "month").agg(F.count(F.lit(1)).alias("orders"))
    so_far = F.sum("orders").over(Window.partitionBy("customer_unique_id").orderBy("month"))
    people = wh.dim_customer.where("first_order_date is not null").select(
        "customer_unique_id", F.trunc("first_order_date", "month").alias("cohort")
    )
    active = (
        bought.withColumn("second", (so_far > 1) & (so_far - F.col("orders") <= 1))
        .join(people, "customer_unique_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.count_if("second").alias("new_repeats"))
    )
    latest = F.max("purchase_date")
    complete = wh.fact_orders.agg(F.trunc(F.when(latest == F.last_day(latest), latest).otherwise(F.add_months(latest, -1)), "month").alias("last"))
    followed = F.when(F.col("cohort") <= F.col("last"), F.sequence("cohort", "last", F.expr("interval 1 month")))
    grid = (
        people.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
        .crossJoin(complete)  # one row
        .select("cohort", "cohort_customers", F.posexplode(followed).alias("months_since", "month"))
    )
    repeats = F.sum(F.coalesce("new_repeats", F.lit(0))).over(Window.partitionBy("cohort").orderBy("months_since"))
    return (
        grid.join(active, ["cohort", "month"], "left")
        .select(
            year_month(F.col("cohort")).alias("cohort_month"),
            "months_since",
            "cohort_customers",
            F.coalesce("active", F.lit(0)).cast("long").alias("active_customers"),
            repeats.alias("repeat_customers"),
            (repeats / F.col("cohort_customers")).alias("repeat_purchase_rate"),
        )
        .orderBy("cohort_month", "months_since")
    )


def delivery_estimate_review(wh: Warehouse, filters: Filters = Filters(), target: int = 92) -> DataFrame:
    """Promised and actual delivery days per route from seller state to customer state.

    ``days_needed`` is the shortest promise that at least ``target`` percent of the route's
    orders would have kept. Orders are counted per route and number of days first, so a
    busy route takes no more room than a quiet one.
    """
    if not 0 < target <= 100:
        raise ValueError(f"target must be a percentage above 0: {target}")
    route = ["seller_state", "customer_state"]
    promised = wh.fact_orders.select("order_id", F.datediff("estimated_delivery_date", "purchase_date").alias("promised"))
    delivered = Slicer(wh, filters).bridge(route).where((F.col("order_status") == DELIVERED) & F.col("delivery_days").isNotNull())
    by_days = delivered.join(promised, "order_id").groupBy(*route, "delivery_days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.count("promised").alias("promises"), F.count_if(F.col("is_late") == 0).alias("on_time")
    )
    whole = Window.partitionBy(*route)
    kept = F.sum("n").over(whole.orderBy("delivery_days")) * 100 >= F.sum("n").over(whole) * target
    orders = F.sum("n")
    return (
        by_days.withColumn("kept", kept)
        .groupBy(*route)
        .agg(
            orders.alias("delivered_orders"),
            (F.sum("promised") / F.sum("promises")).alias("average_promised_days"),
            (F.sum(F.col("delivery_days") * F.col("n")) / orders).alias("average_delivery_days"),
            (F.sum("on_time") / orders).alias("on_time_delivery_rate"),
            F.min(F.when(F.col("kept"), F.col("delivery_days"))).cast("int").alias("days_needed"),
        )
        .orderBy(*route)
    )


def seller_score_drivers(wh: Warehouse, filters: Filters = Filters(), min_reviews: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """Why a seller's review score differs from the marketplace's: goods, lateness or the seller.

    A review counts once for each seller and category on its delivered order. The category
    effect is what the seller's categories score above the average, the delivery effect what
    late or timely delivery adds within them, and the seller effect is the rest.
    """
    orders = Slicer(wh, filters).bridge(["seller_id", "category"], columns=("order_id", "order_status", "is_late")).where(F.col("order_status") == DELIVERED)
    reviews = orders.join(wh.fact_reviews.select("order_id", "review_id", "review_score"), "order_id")
    counts = reviews.groupBy("seller_id").agg(F.count_distinct("review_id").alias("review_count")).where(F.col("review_count") >= min_reviews)
    cells = reviews.groupBy("seller_id", "category", "is_late").agg(F.count("review_score").alias("n"), F.sum("review_score").alias("score"))

    def mean(over: WindowSpec) -> Column:
        return F.sum("score").over(over) / F.sum("n").over(over)

    # A row per category and lateness: few, however many sellers there are.
    levels = cells.groupBy("category", "is_late").agg(F.sum("n").alias("n"), F.sum("score").alias("score")).select(
        F.col("category").alias("of_category"),
        F.col("is_late").alias("of_late"),
        mean(Window.partitionBy()).alias("overall"),
        mean(Window.partitionBy("category")).alias("in_category"),
        (F.col("score") / F.col("n")).alias("in_level"),
    )
    placed = cells.join(levels, F.col("category").eqNullSafe(F.col("of_category")) & F.col("is_late").eqNullSafe(F.col("of_late")))

    def effect(of_unit: Column) -> Column:
        return F.round(F.sum(of_unit) / F.sum("n"), 4)

    n = F.col("n")
    effects = placed.groupBy("seller_id").agg(
        exact_round(F.sum("score"), F.sum("n"), 4).alias("avg_review_score"),
        effect(n * (F.col("in_category") - F.col("overall"))).alias("category_effect"),
        effect(n * (F.col("in_level") - F.col("in_category"))).alias("delivery_effect"),
        effect(F.col("score") - n * F.col("in_level")).alias("seller_effect"),
    )
    return counts.join(effects, "seller_id").orderBy("seller_id")
