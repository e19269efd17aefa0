"""Slicers and the base frames every measure aggregates.

* **O**  orders passing the period and customer-state slicers (every status);
  **Od** its delivered subset.
* **L**  lines of O that also pass the category and seller-state slicers (any
  status); **Ld** its delivered subset.
* **B**  distinct ``(by..., order_id)`` of L: carries a line-level selection back to
  orders and reviews, counting an order once per group.

Filters flow from the dimensions to the facts and never back: the category and
seller-state slicers reach lines only. The frames are cut from the warehouse's two
reporting views (orders and lines with every sliceable attribute attached), so each
slicer is a literal filter pushed to the scan and, on stored views, a month-partition
prune. A line whose product or seller is unknown carries NULL attributes, passes
only unset slicers and groups under NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import DATE_ATTRIBUTES, date_attribute, in_period, year_month
from marketlens.operators.warehouse import ORDER_MARKS, REVIEW_TOTALS, Warehouse
from marketlens.params import DELIVERED, Filters, Period

CUSTOMER_ATTRIBUTES = {
    "customer_state": "most_recent_customer_state",
    "customer_city": "most_recent_customer_city",
}
PRODUCT_ATTRIBUTES = {"category": "category"}
SELLER_ATTRIBUTES = {"seller_state": "seller_state", "seller_city": "seller_city"}

# Grouping columns by the table they come from.
ORDER_DIMENSIONS = frozenset(DATE_ATTRIBUTES) | frozenset(CUSTOMER_ATTRIBUTES) | {"customer_unique_id"}
PRODUCT_DIMENSIONS = frozenset(PRODUCT_ATTRIBUTES) | {"product_id"}
SELLER_DIMENSIONS = frozenset(SELLER_ATTRIBUTES) | {"seller_id"}
LINE_DIMENSIONS = PRODUCT_DIMENSIONS | SELLER_DIMENSIONS
DIMENSIONS = ORDER_DIMENSIONS | LINE_DIMENSIONS

_ORDER_COLUMNS = ("order_id", "customer_unique_id", "order_status", "purchase_date", "is_late", "delivery_days")
_LINE_COLUMNS = (*_ORDER_COLUMNS, "first_order_date", "product_id", "seller_id", "price", "freight_value")


def check_dimensions(by: list[str] | tuple[str, ...]) -> list[str]:
    unknown = [c for c in by if c not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown grouping columns {unknown}; choose from {sorted(DIMENSIONS)}")
    if len(set(by)) != len(by):
        raise ValueError(f"grouping columns repeat: {by}")
    return list(by)


def _isin(col: Column, values: tuple) -> Column:
    present = [v for v in values if v is not None]
    cond = col.isin(*present) if present else F.lit(False)
    return cond | col.isNull() if None in values else cond


@dataclass(frozen=True)
class Slicer:
    """Builds the base frames for one warehouse under one set of filters."""

    wh: Warehouse
    filters: Filters = Filters()

    @property
    def period(self) -> Period:
        """The selected dates: the period, or the whole calendar when unset."""
        return self.filters.period or self.wh.calendar

    def with_filters(self, filters: Filters) -> Slicer:
        return Slicer(self.wh, filters)

    def _sliced(self, frame: DataFrame, f: Filters, line_slicers: bool) -> DataFrame:
        if f.period is not None:
            frame = frame.where(in_period(F.col("purchase_date"), f.period))
            # Redundant with the date test; lets a table stored by month skip partitions.
            frame = frame.where(
                F.col("year_month").between(f.period.start.strftime("%Y-%m"), f.period.end.strftime("%Y-%m"))
            )
        if f.customer_states is not None:
            frame = frame.where(_isin(F.col("customer_state"), f.customer_states))
        if line_slicers and f.categories is not None:
            frame = frame.where(_isin(F.col("category"), f.categories))
        if line_slicers and f.seller_states is not None:
            frame = frame.where(_isin(F.col("seller_state"), f.seller_states))
        return frame

    @staticmethod
    def _with_dates(frame: DataFrame, by: list[str]) -> DataFrame:
        for name in by:
            if name in DATE_ATTRIBUTES and name not in frame.columns:
                frame = frame.withColumn(name, date_attribute(name, F.col("purchase_date")))
        return frame

    @staticmethod
    def _stored(frame: DataFrame, names: tuple[str, ...]) -> list[str]:
        """Which of these columns, that only stored views have, are there."""
        return [c for c in names if c in frame.columns]

    @property
    def has_review_totals(self) -> bool:
        return set(REVIEW_TOTALS) <= set(self.wh.report_orders.columns) & set(self.wh.report_lines.columns)

    def order_mark(self, by: list[str] = (), filters: Filters | None = None) -> str | None:
        """The stored mark that is true on one selected line per group of ``by`` and order.

        None if there is no such mark: a slicer may have dropped the marked line of an order
        whose other lines stay.
        """
        f = self.filters if filters is None else filters
        keys = set(by) & LINE_DIMENSIONS
        if keys == {"category"} and f.seller_states is None:
            mark = "first_in_category"
        elif "seller_id" in keys and keys <= SELLER_DIMENSIONS and f.categories is None:
            mark = "first_of_seller"
        elif not keys and f.categories is None and f.seller_states is None:
            mark = "first_of_order"
        else:
            return None
        return mark if mark in self.wh.report_lines.columns else None

    def orders(self, by: list[str] = (), filters: Filters | None = None) -> DataFrame:
        """O with the order-level grouping columns of ``by`` attached."""
        f = self.filters if filters is None else filters
        o = self._sliced(self.wh.report_orders, f, line_slicers=False)
        wanted = [c for c in by if c in ORDER_DIMENSIONS and c not in _ORDER_COLUMNS]
        o = self._with_dates(o, wanted)
        return o.select(*_ORDER_COLUMNS, "first_order_date", *wanted, *self._stored(o, REVIEW_TOTALS))

    def delivered_orders(self, by: list[str] = (), filters: Filters | None = None) -> DataFrame:
        """Od."""
        return self.orders(by, filters).where(F.col("order_status") == DELIVERED)

    def lines(self, by: list[str] = (), filters: Filters | None = None) -> DataFrame:
        """L: lines of O passing the line slicers, with every column of ``by``."""
        f = self.filters if filters is None else filters
        lines = self._sliced(self.wh.report_lines, f, line_slicers=True)
        wanted = [c for c in by if c not in _LINE_COLUMNS]
        lines = self._with_dates(lines, wanted)
        return lines.select(*_LINE_COLUMNS, *wanted, *self._stored(lines, (*REVIEW_TOTALS, *ORDER_MARKS)))

    def delivered_lines(self, by: list[str] = (), filters: Filters | None = None) -> DataFrame:
        """Ld."""
        return self.lines(by, filters).where(F.col("order_status") == DELIVERED)

    def bridge(self, by: list[str] = (), filters: Filters | None = None, columns: tuple[str, ...] = _ORDER_COLUMNS) -> DataFrame:
        """B: distinct (by..., order) of L with the order's status and delivery figures.

        Fewer ``columns`` (all are the order's own) make the rows to compare shorter.
        Stored lines are marked, so that none need comparing.
        """
        mark, lines = self.order_mark(by, filters), self.lines(by, filters)
        wanted = [*by, *[c for c in columns if c not in by]]
        return lines.select(*wanted).distinct() if mark is None else lines.where(mark).select(*wanted)


def _restrict_lines(wh: Warehouse, keep_lines: DataFrame, line_filter: Column) -> Warehouse:
    return replace(
        wh,
        fact_order_items=wh.fact_order_items.join(keep_lines, "product_id" if "product_id" in keep_lines.columns
                                                  else "seller_id", "left_semi"),
        report_lines=wh.report_lines.where(line_filter).drop(*ORDER_MARKS),
    )


def _restrict_orders(wh: Warehouse, orders: DataFrame, order_filter: Column) -> Warehouse:
    keep = orders.select("order_id")
    return replace(
        wh,
        fact_orders=orders,
        fact_order_items=wh.fact_order_items.join(keep, "order_id", "left_semi"),
        fact_reviews=wh.fact_reviews.join(keep, "order_id", "left_semi"),
        report_orders=wh.report_orders.where(order_filter),
        report_lines=wh.report_lines.where(order_filter),
    )


def slice_period(wh: Warehouse, period: Period) -> Warehouse:
    """The warehouse restricted to orders purchased in ``period`` (inclusive), with
    their lines and reviews: the period slicer reaches all three facts."""
    cond = in_period(F.col("purchase_date"), period)
    return _restrict_orders(wh, wh.fact_orders.where(cond), cond)


def slice_customer_state(wh: Warehouse, states) -> Warehouse:
    """The warehouse restricted to orders of persons whose most recent state is in
    ``states``, with their lines and reviews."""
    states = tuple(states)
    people = wh.dim_customer.where(_isin(F.col("most_recent_customer_state"), states)).select("customer_unique_id")
    orders = wh.fact_orders.join(people, "customer_unique_id", "left_semi")
    return _restrict_orders(wh, orders, _isin(F.col("customer_state"), states))


def slice_category(wh: Warehouse, categories) -> Warehouse:
    """Lines restricted to products of ``categories``; orders and reviews unchanged,
    since the category slicer reaches lines only."""
    categories = tuple(categories)
    products = wh.dim_product.where(_isin(F.col("category"), categories)).select("product_id")
    return _restrict_lines(wh, products, _isin(F.col("category"), categories))


def slice_seller_state(wh: Warehouse, states) -> Warehouse:
    """Lines restricted to sellers located in ``states``; orders and reviews unchanged."""
    states = tuple(states)
    sellers = wh.dim_seller.where(_isin(F.col("seller_state"), states)).select("seller_id")
    return _restrict_lines(wh, sellers, _isin(F.col("seller_state"), states))


def order_bridge(wh: Warehouse, by: list[str] = (), filters: Filters = Filters()) -> DataFrame:
    """Distinct (by..., order) pairs of the selected lines, any status: carries a line
    selection to orders and reviews, each order once per group."""
    return Slicer(wh, filters).bridge(check_dimensions(by))


def exclude_partial_month(wh: Warehouse, df: DataFrame, month_col: str = "year_month") -> DataFrame:
    """Monthly rows without the latest month when it is incomplete."""
    return latest_complete_month_filter(wh, df, month_col)


def latest_complete_month_filter(wh: Warehouse, df: DataFrame, month_col: str = "year_month") -> DataFrame:
    """Drop the month of the latest purchase date unless that date is a month end.

    The latest date is a one-row global aggregate, joined as a one-row frame.
    """
    latest = wh.fact_orders.agg(F.max("purchase_date").alias("_latest"))
    partial = latest.select(
        F.when(F.last_day("_latest") != F.col("_latest"), year_month(F.col("_latest"))).alias("_partial_month")
    )
    return (
        df.crossJoin(partial)
        .where(F.col("_partial_month").isNull() | (F.col(month_col) != F.col("_partial_month")))
        .drop("_partial_month")
    )
