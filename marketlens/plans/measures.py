"""The 35 report measures and ``kpi_table``: any measures, by any dimension columns,
under any slicers.

A measure is a final expression over a few *base aggregates*. Each base aggregate is
one ``groupBy(by).agg(...)`` over one base frame (Ld, B, O, ...), so a table of many
measures costs one aggregate per base frame, not one per measure. The base results
are joined null-safely on the grouping columns.

Scopes:
* ``A`` - all four slicers (line grain);
* ``S`` - all four slicers, carried to orders and reviews through the bridge B;
* ``O`` - period and customer state only. Grouped by a line-level column (category,
  seller), such a measure repeats its order-level figure on every row, because the
  filter cannot reach orders; ``strict=True`` raises instead.

Ratios are unrounded doubles, NULL when the denominator is 0 or NULL; empty counts
are 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import (
    DATE_ATTRIBUTES,
    date_attribute,
    lit_date,
    month_end_shift_targets,
    shift_back,
)
from marketlens.functions.rounding import money, ratio
from marketlens.operators.warehouse import MAX_CALENDAR_DAYS, REVIEW_TOTALS, Warehouse
from marketlens.params import (
    CANCELLED_STATUSES,
    DEFAULT_MATERIALITY,
    DEFAULT_MIN_REVIEWS,
    DEFAULT_TOP_SELLERS,
    Filters,
    Period,
)
from marketlens.plans.slicing import (
    LINE_DIMENSIONS,
    ORDER_DIMENSIONS,
    PRODUCT_DIMENSIONS,
    SELLER_DIMENSIONS,
    Slicer,
    check_dimensions,
)


@dataclass(frozen=True)
class Settings:
    """Thresholds used by some measures."""

    materiality: float = DEFAULT_MATERIALITY
    min_reviews: int = DEFAULT_MIN_REVIEWS
    top_sellers: int = DEFAULT_TOP_SELLERS


@dataclass(frozen=True)
class Measure:
    name: str
    scope: str
    bases: tuple[str, ...]
    expression: Callable[[Settings], Column]
    is_count: bool = False


def _c(name: str) -> Column:
    return F.col(name)


def _count(name: str) -> Callable[[Settings], Column]:
    return lambda s: F.coalesce(_c(name), F.lit(0)).cast("long")


def _mom(prev: str) -> Callable[[Settings], Column]:
    return lambda s: ratio(F.coalesce(_c("_revenue"), F.lit(0)) - _c(prev), _c(prev))


def _score_on_time(s: Settings) -> Column:
    return ratio(_c("_r0_sum"), _c("_r0_rows"))


def _score_late(s: Settings) -> Column:
    return ratio(_c("_r1_sum"), _c("_r1_rows"))


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("total_revenue", "A", ("lines",), lambda s: money(_c("_revenue"))),
        Measure("total_orders", "A", ("lines", "line_orders"), _count("_orders"), True),
        Measure("average_order_value", "A", ("lines", "line_orders"), lambda s: ratio(_c("_revenue"), _c("_orders"))),
        Measure("units_sold", "A", ("lines",), _count("_units"), True),
        Measure("revenue_previous_month", "A", ("shifted",), lambda s: money(_c("_prev_month"))),
        Measure("revenue_mom_change", "A", ("lines", "shifted"), _mom("_prev_month")),
        Measure(
            "revenue_mom_change_material",
            "A",
            ("lines", "shifted"),
            lambda s: F.when(F.coalesce(_c("_revenue"), F.lit(0)) >= F.lit(s.materiality), _mom("_prev_month")(s)),
        ),
        Measure("revenue_previous_year", "A", ("shifted",), lambda s: money(_c("_prev_year"))),
        Measure("revenue_yoy_change", "A", ("lines", "shifted"), _mom("_prev_year")),
        Measure("category_revenue_share", "A", ("lines", "category_total"), lambda s: ratio(_c("_revenue"), _c("_category_total"))),
        Measure("freight_cost_ratio", "A", ("lines",), lambda s: ratio(_c("_freight"), _c("_revenue"))),
        Measure("active_customers", "A", ("lines", "line_persons"), _count("_active"), True),
        Measure("new_customers", "A", ("lines", "line_persons"), _count("_new"), True),
        Measure(
            "returning_customers",
            "A",
            ("lines", "line_persons"),
            lambda s: (F.coalesce(_c("_active"), F.lit(0)) - F.coalesce(_c("_new"), F.lit(0))).cast("long"),
            True,
        ),
        Measure("repeat_customers", "A", ("lines", "line_persons"), _count("_repeat"), True),
        Measure("repeat_purchase_rate", "A", ("lines", "line_persons"), lambda s: ratio(_c("_repeat"), _c("_active"))),
        Measure("orders_per_customer", "A", ("lines", "line_persons"), lambda s: ratio(_c("_orders"), _c("_active"))),
        Measure("revenue_per_customer", "A", ("lines", "line_persons"), lambda s: ratio(_c("_revenue"), _c("_active"))),
        Measure("total_sellers", "A", ("sellers",), _count("_sellers"), True),
        Measure("seller_review_count", "S", ("review_ids",), _count("_review_ids"), True),
        Measure(
            "avg_seller_review_score",
            "S",
            ("review_ids", "bridge"),
            lambda s: F.when(
                F.coalesce(_c("_review_ids"), F.lit(0)) >= s.min_reviews, ratio(_c("_bscore_sum"), _c("_bscore_rows"))
            ),
        ),
        Measure("avg_seller_delivery_days", "S", ("bridge",), lambda s: ratio(_c("_bdays_sum"), _c("_bdays_rows"))),
        Measure("seller_late_delivery_rate", "S", ("bridge",), lambda s: ratio(_c("_blate"), _c("_bdelivered"))),
        Measure("seller_cancellation_rate", "S", ("bridge",), lambda s: ratio(_c("_bcancelled"), _c("_borders"))),
        Measure(
            "top10_seller_revenue_share", "A", ("sellers", "seller_total"), lambda s: ratio(_c("_top_revenue"), _c("_seller_total"))
        ),
        Measure("average_delivery_days", "O", ("orders",), lambda s: ratio(_c("_od_days_sum"), _c("_od_days_rows"))),
        Measure("on_time_delivery_rate", "O", ("orders",), lambda s: ratio(_c("_od_on_time"), _c("_od"))),
        Measure("late_delivery_rate", "O", ("orders",), lambda s: ratio(_c("_od") - _c("_od_on_time"), _c("_od"))),
        Measure("average_review_score", "O", ("orders",), lambda s: ratio(_c("_r_sum"), _c("_r_rows"))),
        Measure("reviewed_orders", "A", ("bridge",), _count("_reviewed_orders"), True),
        Measure("review_coverage", "A", ("bridge", "lines", "line_orders"), lambda s: ratio(_c("_reviewed_orders"), _c("_orders"))),
        Measure("avg_review_score_on_time", "O", ("orders",), _score_on_time),
        Measure("avg_review_score_late", "O", ("orders",), _score_late),
        Measure("late_delivery_review_gap", "O", ("orders",), lambda s: _score_on_time(s) - _score_late(s)),
        Measure("cancellation_rate", "O", ("orders",), lambda s: ratio(_c("_o_cancelled"), _c("_o_all"))),
    ]
}

MEASURE_NAMES = tuple(MEASURES)

# What the line aggregate must tell apart for a measure, besides summing up the lines.
_LINE_DETAILS = {"line_orders", "line_persons"}

# Which base aggregates come from order-level frames (reachable keys only).
_ORDER_SCOPED_BASES = {"orders"}


def _without(by: list[str], dims: frozenset) -> list[str]:
    return [c for c in by if c not in dims]


class _Bases:
    """Computes base aggregates for one grouping under one slicer.

    Measures that share a base frame share one aggregate: all line measures come
    from one two-level aggregate over (by, person), all bridge measures from one
    aggregate over B joined to per-order review totals, all order measures from one
    aggregate over O joined to the same totals.
    """

    def __init__(self, slicer: Slicer, by: list[str], settings: Settings, needs: set[str], shifts: tuple[int, ...]):
        self.s = slicer
        self.by = by
        self.settings = settings
        self.needs = needs
        self.shifts = shifts
        self.order_by = [c for c in by if c in ORDER_DIMENSIONS]

    @property
    def spark(self) -> SparkSession:
        return self.s.wh.fact_orders.sparkSession

    def lines(self) -> DataFrame:
        """Revenue, units, freight, orders, active, repeat and new customers.

        Lines are reduced to (by, person) first; an order belongs to one person, so
        the persons' distinct orders add up to the group's distinct orders. Where no
        measure counts persons, to (by, order), and where none counts orders, to the group.
        Where stored lines are marked, orders are counted by their marks.
        """
        mark = self.s.order_mark(self.by)
        if "line_persons" not in self.needs and mark is not None:
            return self.s.delivered_lines(self.by).groupBy(*self.by).agg(
                F.sum("price").alias("_revenue"), F.count(F.lit(1)).alias("_units"), F.sum("freight_value").alias("_freight"),
                F.count_if(F.col(mark)).alias("_orders"),
            )
        if "line_persons" not in self.needs:
            keys = [*self.by, "order_id"] if "line_orders" in self.needs else self.by
            sums = self.s.delivered_lines(self.by).groupBy(*keys).agg(
                F.sum("price").alias("_p_revenue"), F.count(F.lit(1)).alias("_p_units"), F.sum("freight_value").alias("_p_freight")
            )
            orders = [F.count("order_id").alias("_orders")] if "line_orders" in self.needs else []
            return sums.groupBy(*self.by).agg(
                F.sum("_p_revenue").alias("_revenue"), F.sum("_p_units").alias("_units"), F.sum("_p_freight").alias("_freight"), *orders
            )
        per_person = (
            self.s.delivered_lines(self.by)
            .groupBy(*self.by, "customer_unique_id")
            .agg(
                F.sum("price").alias("_p_revenue"),
                F.count(F.lit(1)).alias("_p_units"),
                F.sum("freight_value").alias("_p_freight"),
                (F.count_distinct("order_id") if mark is None else F.count_if(F.col(mark))).alias("_n"),
                F.min("first_order_date").alias("first_order_date"),
            )
        )
        first = F.col("first_order_date")
        dates = [c for c in self.by if c in DATE_ATTRIBUTES]
        if dates:
            # A group's dates run from its first to its last selected day, so March of two
            # years covers what lies between as well.
            d = F.col("_day")
            days = self.spark.range(1).select(F.explode(F.sequence(lit_date(self.s.period.start), lit_date(self.s.period.end))).alias("_day"))
            ranges = days.groupBy(*(date_attribute(a, d).alias(a) for a in dates)).agg(F.min(d).alias("_from"), F.max(d).alias("_to"))
            per_person = per_person.join(F.broadcast(ranges), dates)
            new = first.between(F.col("_from"), F.col("_to"))
        else:
            new = first.between(lit_date(self.s.period.start), lit_date(self.s.period.end))
        return per_person.groupBy(*self.by).agg(
            F.sum("_p_revenue").alias("_revenue"),
            F.sum("_p_units").alias("_units"),
            F.sum("_p_freight").alias("_freight"),
            F.sum("_n").alias("_orders"),
            F.count(F.lit(1)).alias("_active"),
            F.count_if(F.col("_n") > 1).alias("_repeat"),
            F.count_if(F.coalesce(new, F.lit(False))).alias("_new"),
        )

    def sellers(self) -> DataFrame:
        """Selling sellers and the revenue of the top sellers (competition rank, ties kept)."""
        keys = self.by + ([] if "seller_id" in self.by else ["seller_id"])
        per_seller = self.s.delivered_lines(self.by).groupBy(*keys).agg(F.sum("price").alias("_seller_revenue"))
        count = per_seller.groupBy(*self.by).agg(F.count(F.lit(1)).alias("_sellers"))
        # A rank filter: Spark keeps only the top rows of each task before ranking.
        rank = F.rank().over(Window.partitionBy(*self.by).orderBy(F.desc("_seller_revenue")))
        top = (
            per_seller.withColumn("_rank", rank)
            .where(F.col("_rank") <= self.settings.top_sellers)
            .groupBy(*self.by)
            .agg(F.sum("_seller_revenue").alias("_top_revenue"))
        )
        return _merge(count, top, self.by)

    def shifted(self) -> DataFrame:
        """Revenue over the selected dates moved back by each requested number of months.

        Each selected date maps to its shifted dates through a small mapping frame
        (one row per selected day and shift, bounded by the period length) that is
        broadcast to the lines; the period slicer is replaced by the mapping, the
        other slicers stay, and every shift is read in the same scan.
        """
        period = self.s.period
        days = (period.end - period.start).days + 1
        if days > MAX_CALENDAR_DAYS:
            raise ValueError(f"period of {days} days is too long to shift")
        date_by = [c for c in self.by if c in DATE_ATTRIBUTES]
        rest = [c for c in self.by if c not in DATE_ATTRIBUTES]
        x = F.col("_selected")
        selected = self.spark.range(1).select(
            F.explode(F.sequence(lit_date(period.start), lit_date(period.end))).alias("_selected")
        )
        mappings = [
            selected.select(
                *[date_attribute(a, x).alias(a) for a in date_by],
                F.lit(months).alias("_shift"),
                F.explode(month_end_shift_targets(x, months)).alias("_target"),
            )
            for months in self.shifts
        ]
        mapping = mappings[0]
        for more in mappings[1:]:
            mapping = mapping.unionByName(more)
        mapping = mapping.distinct()
        lower = shift_back(period, max(self.shifts)).start
        widened = Filters(
            period=Period(lower, period.end),
            categories=self.s.filters.categories,
            customer_states=self.s.filters.customer_states,
            seller_states=self.s.filters.seller_states,
        )
        lines = self.s.delivered_lines(rest, widened)
        joined = lines.join(F.broadcast(mapping), F.col("purchase_date") == F.col("_target"), "inner")
        return joined.groupBy(*self.by).agg(
            *[F.sum(F.when(F.col("_shift") == m, F.col("price"))).alias(_shift_column(m)) for m in self.shifts]
        )

    def _total_with(self, cleared: str, dims: frozenset, alias: str) -> tuple[DataFrame | None, list[str]]:
        keys = _without(self.by, dims)
        if getattr(self.s.filters, cleared) is None and keys == self.by:
            return None, keys
        lines = self.s.delivered_lines(keys, self.s.filters.without(cleared))
        return lines.groupBy(*keys).agg(F.sum("price").alias(alias)), keys

    def category_total(self) -> tuple[DataFrame | None, list[str]]:
        """Revenue with the category slicer cleared (None: equal to the group's revenue)."""
        return self._total_with("categories", PRODUCT_DIMENSIONS, "_category_total")

    def seller_total(self) -> tuple[DataFrame | None, list[str]]:
        """Revenue with the seller-state slicer cleared (None: equal to the group's revenue)."""
        return self._total_with("seller_states", SELLER_DIMENSIONS, "_seller_total")

    def _with_reviews(self, orders: DataFrame) -> DataFrame:
        """Orders with the number of their reviews and the sum of their scores."""
        if self.s.has_review_totals:
            return orders.withColumnsRenamed({"review_rows": "_rows", "review_score": "_score"})
        totals = self.s.wh.fact_reviews.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("_rows"), F.sum("review_score").alias("_score")
        )
        return orders.join(totals, "order_id", "left")

    def _bridged(self) -> DataFrame:
        # The same columns for all who ask, so that Spark compares the rows once.
        return self.s.bridge(self.by, columns=("order_id", "order_status", "is_late", "delivery_days", *(REVIEW_TOTALS if self.s.has_review_totals else ())))

    def review_ids(self) -> DataFrame:
        """Distinct review ids on the bridged orders (a shared id counts once)."""
        if self.s.has_review_totals:
            # Ids found on one order only add up; only the others must be compared.
            b = self._bridged().where("review_rows > 0")
            own = b.groupBy(*self.by).agg(F.sum("own_reviews").alias("_own"))
            ids = b.select(*self.by, F.explode("shared_reviews").alias("_id"))
            shared = ids.groupBy(*self.by).agg(F.count_distinct("_id").alias("_shared"))
            both = F.coalesce(F.col("_own"), F.lit(0)) + F.coalesce(F.col("_shared"), F.lit(0))
            return _merge(own, shared, self.by, "left").select(*self.by, both.alias("_review_ids"))
        reviews = self.s.wh.fact_reviews.select("order_id", "review_id")
        b = self.s.bridge(self.by, columns=("order_id",))
        return b.join(reviews, "order_id", "inner").groupBy(*self.by).agg(
            F.count_distinct("review_id").alias("_review_ids")
        )

    def bridge(self) -> DataFrame:
        """Bridged orders: status, delivery and review figures, one aggregate."""
        b = self._with_reviews(self._bridged())
        delivered = F.col("order_status") == "delivered"
        return b.groupBy(*self.by).agg(
            F.count(F.lit(1)).alias("_borders"),
            F.count_if(F.col("order_status").isin(*CANCELLED_STATUSES)).alias("_bcancelled"),
            F.count_if(delivered).alias("_bdelivered"),
            F.count_if(delivered & (F.col("is_late") == 1)).alias("_blate"),
            F.sum(F.when(delivered, F.col("delivery_days"))).alias("_bdays_sum"),
            F.count(F.when(delivered, F.col("delivery_days"))).alias("_bdays_rows"),
            F.sum("_score").alias("_bscore_sum"),
            F.sum("_rows").alias("_bscore_rows"),
            F.count_if(delivered & F.col("_rows").isNotNull()).alias("_reviewed_orders"),
        )

    def orders(self) -> DataFrame:
        """O: status and delivery counts and review figures of delivered orders."""
        o = self._with_reviews(self.s.orders(self.order_by))
        delivered = F.col("order_status") == "delivered"
        on_time = delivered & (F.col("is_late") == 0)
        late = delivered & (F.col("is_late") == 1)
        return o.groupBy(*self.order_by).agg(
            F.count(F.lit(1)).alias("_o_all"),
            F.count_if(F.col("order_status").isin(*CANCELLED_STATUSES)).alias("_o_cancelled"),
            F.count_if(delivered).alias("_od"),
            F.count_if(on_time).alias("_od_on_time"),
            F.sum(F.when(delivered, F.col("delivery_days"))).alias("_od_days_sum"),
            F.count(F.when(delivered, F.col("delivery_days"))).alias("_od_days_rows"),
            F.sum(F.when(delivered, F.col("_score"))).alias("_r_sum"),
            F.sum(F.when(delivered, F.col("_rows"))).alias("_r_rows"),
            F.sum(F.when(on_time, F.col("_score"))).alias("_r0_sum"),
            F.sum(F.when(on_time, F.col("_rows"))).alias("_r0_rows"),
            F.sum(F.when(late, F.col("_score"))).alias("_r1_sum"),
            F.sum(F.when(late, F.col("_rows"))).alias("_r1_rows"),
        )


_SHIFT_COLUMNS = {1: "_prev_month", 12: "_prev_year"}


def _shift_column(months: int) -> str:
    return _SHIFT_COLUMNS.get(months, f"_prev_{months}")
_SHIFTS_OF = {"revenue_previous_month": 1, "revenue_mom_change": 1, "revenue_mom_change_material": 1,
              "revenue_previous_year": 12, "revenue_yoy_change": 12}


def _merge(left: DataFrame | None, right: DataFrame, keys: list[str], how: str = "full") -> DataFrame:
    """Join two aggregates on ``keys``, treating NULL keys as equal."""
    if left is None:
        return right
    if not keys:
        return left.crossJoin(right)
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = l.join(r, cond, how)
    key_cols = [
        (F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")) if how == "full" else F.col(f"_l.{k}")).alias(k) for k in keys
    ]
    others = [F.col(f"_l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"_r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *others)


def kpi_table(
    wh: Warehouse,
    measures: list[str] | tuple[str, ...],
    by: list[str] | tuple[str, ...] = (),
    filters: Filters = Filters(),
    settings: Settings = Settings(),
    strict: bool = False,
) -> DataFrame:
    """Any of the 35 measures by any dimension columns under any slicers.

    Returns one row per group that has rows in any base frame the measures need,
    with the grouping columns followed by the measures in the order asked.
    """
    by = check_dimensions(by)
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    chosen = [MEASURES[m] for m in measures]
    line_keys = [c for c in by if c in LINE_DIMENSIONS]
    if strict and line_keys and any(m.scope == "O" for m in chosen):
        raise ValueError(f"order-level measures cannot be grouped by line columns {line_keys}")

    needs = {b for m in chosen for b in m.bases}
    shifts = tuple(sorted({_SHIFTS_OF[m.name] for m in chosen if m.name in _SHIFTS_OF}))
    bases = _Bases(Slicer(wh, filters), by, settings, needs, shifts)

    lookups: list[tuple[DataFrame, list[str]]] = []
    aliases: list[Column] = []
    for base, alias in (("category_total", "_category_total"), ("seller_total", "_seller_total")):
        if base in needs:
            total, keys = getattr(bases, base)()
            if total is None:
                # No slicer to clear and no column to roll up: the group's own revenue.
                needs.add("lines")
                aliases.append(F.col("_revenue").alias(alias))
            else:
                lookups.append((total, keys))

    full: DataFrame | None = None
    order_level: list[DataFrame] = []
    for base in sorted(needs - {"category_total", "seller_total"} - _LINE_DETAILS):
        if base in _ORDER_SCOPED_BASES:
            order_level.append(getattr(bases, base)())
        else:
            full = _merge(full, getattr(bases, base)(), by)

    if full is None:
        rows = bases.s.lines(by).select(*by).distinct() if line_keys else None
        for agg in order_level:
            rows = _merge(rows, agg, bases.order_by, "left" if rows is not None and line_keys else "full")
        full = rows
    else:
        # Grouped only by order-level columns, order figures may have groups of their
        # own; grouped by line columns they repeat on the line groups' rows.
        for agg in order_level:
            full = _merge(full, agg, bases.order_by, "left" if line_keys else "full")
    for lookup, keys in lookups:
        full = _merge(full, lookup, keys, "left")
    if aliases:
        full = full.select("*", *aliases)

    return full.select(*by, *[m.expression(settings).alias(m.name) for m in chosen])


def measure(
    wh: Warehouse,
    name: str,
    by: list[str] | tuple[str, ...] = (),
    filters: Filters = Filters(),
    settings: Settings = Settings(),
) -> DataFrame:
    """One measure as a frame ``(by..., value)``."""
    return kpi_table(wh, [name], by, filters, settings).withColumnRenamed(name, "value")


def shift_period(
    wh: Warehouse, by: list[str] | tuple[str, ...] = (), filters: Filters = Filters(), months: int = 1
) -> DataFrame:
    """Delivered revenue over the selected dates moved back ``months`` calendar months,
    other slicers kept: ``(by..., revenue)``. A whole month maps to a whole month."""
    by = check_dimensions(by)
    if months < 1:
        raise ValueError("months must be at least 1")
    bases = _Bases(Slicer(wh, filters), by, Settings(), {"shifted"}, (months,))
    return bases.shifted().select(*by, money(F.col(_shift_column(months))).alias("revenue"))


def share_of_total(df: DataFrame, value: str, keep: list[str] | tuple[str, ...] = (), name: str | None = None) -> DataFrame:
    """``value`` over its sum within each group of ``keep`` columns (all rows when
    empty), for aggregated rows such as a kpi table; NULL when the sum is 0."""
    total = F.sum(value).over(Window.partitionBy(*keep))
    return df.withColumn(name or f"{value}_share", ratio(F.col(value), total))


def suppress_below(df: DataFrame, metric: str, base: str, minimum: float) -> DataFrame:
    """NULL ``metric`` where ``base`` is below ``minimum``; the row stays, so totals
    computed from the rows are unchanged."""
    return df.withColumn(metric, F.when(F.col(base) >= F.lit(minimum), F.col(metric)))


def top_n_members(df: DataFrame, member: str, value: str, n: int, ties: bool = True) -> DataFrame:
    """Rows of the ``n`` members with the largest ``value``; with ``ties`` equal values
    share a rank and all rows at the cut stay, otherwise ties go to the smaller member."""
    order = Window.orderBy(F.desc(value)) if ties else Window.orderBy(F.desc(value), F.asc(member))
    rank = F.rank() if ties else F.row_number()
    return df.withColumn("rank", rank.over(order).cast("int")).where(F.col("rank") <= n)


def with_totals(
    wh: Warehouse,
    measures: list[str] | tuple[str, ...],
    by: list[str] | tuple[str, ...],
    filters: Filters = Filters(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Rows by ``by`` plus one total row (grouping columns NULL, ``is_total`` true)
    recomputed from the base rows, since distinct counts and ratios do not add up."""
    by = check_dimensions(by)
    rows = kpi_table(wh, measures, by, filters, settings).withColumn("is_total", F.lit(False))
    total = kpi_table(wh, measures, [], filters, settings).withColumn("is_total", F.lit(True))
    for c in by:
        total = total.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    columns = [*by, "is_total", *measures]
    return rows.select(*columns).unionByName(total.select(*columns))
