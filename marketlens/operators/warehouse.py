"""The star schema: calendar, customer, product and seller dimensions; order, line
and review facts.

Shuffles happen only where the grain changes: the order-to-buyer join on
``customer_id``, the per-person aggregate of ``dim_customer`` and the line-to-order
join on ``order_id``. The person key is copied onto every line so that customer
counts never need to join back to orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import date_attribute, date_key, lit_date
from marketlens.operators.staging import StagedTables, stage
from marketlens.params import DEFAULT_CALENDAR, DELIVERED, Period
from marketlens.sources.raw import RawTables, raw_from_folder

# Calendars longer than this are almost certainly a mistake in the bounds; the
# calendar is broadcast to the facts, so its size must stay bounded.
MAX_CALENDAR_DAYS = 366 * 200

# Marks of stored lines, each true on one line per order and value of these columns, so that
# orders are counted without comparing their ids.
ORDER_MARKS = {"first_of_order": (), "first_in_category": ("category",), "first_of_seller": ("seller_id",)}
# What stored orders and lines say about the order's reviews (see ``review_totals``).
REVIEW_TOTALS = ("review_rows", "review_score", "own_reviews", "shared_reviews")


def dim_date(spark: SparkSession, calendar: Period = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day of ``calendar``: key, date, year, month, quarter, names, weekend."""
    days = (calendar.end - calendar.start).days + 1
    if days > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar of {days} days is longer than {MAX_CALENDAR_DAYS}")
    d = F.col("date")
    dates = spark.range(1).select(
        F.explode(F.sequence(lit_date(calendar.start), lit_date(calendar.end))).alias("date")
    )
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        date_attribute("year", d).alias("year"),
        date_attribute("month_number", d).alias("month_number"),
        date_attribute("month_name", d).alias("month_name"),
        date_attribute("year_month", d).alias("year_month"),
        date_attribute("quarter", d).alias("quarter"),
        date_attribute("day_of_week", d).alias("day_of_week"),
        date_attribute("is_weekend", d).alias("is_weekend"),
    )


def orders_with_buyers(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Staged orders with their buyer record: what the order fact and the customer dimension share."""
    # customer_id is unique among buyer records, so the join keeps order grain.
    return stg_orders.join(stg_customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
                           "customer_id", "inner")


def dim_customer(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person with a staged order.

    Location comes from the order with the latest purchase date of any status (the
    greater order_id wins a tie); ``first_order_date`` is the earliest delivered
    purchase date, NULL for a person who never had a delivered order. One grouped
    aggregate with map-side partial aggregation, so a heavy buyer adds one row per
    task to the shuffle, not one row per order.
    """
    joined = orders_with_buyers(stg_orders, stg_customers)
    latest = F.max_by(
        F.struct("customer_city", "customer_state"), F.struct("purchase_date", "order_id")
    )
    return (
        joined.groupBy("customer_unique_id")
        .agg(
            latest.alias("_latest"),
            F.min(F.when(F.col("order_status") == DELIVERED, F.col("purchase_date"))).alias("first_order_date"),
        )
        .select(
            "customer_unique_id",
            F.col("_latest.customer_city").alias("most_recent_customer_city"),
            F.col("_latest.customer_state").alias("most_recent_customer_state"),
            "first_order_date",
        )
    )


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Product id, reporting category, weight and three sizes."""
    return stg_products.select(
        "product_id", "category", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"
    )


def dim_seller(stg_sellers: DataFrame) -> DataFrame:
    """Seller id, cleaned city and state."""
    return stg_sellers.select("seller_id", "seller_city", "seller_state")


def fact_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders of every status with the person key and the integer purchase date key.

    Orders without a buyer record drop (inner join).
    """
    return orders_with_buyers(stg_orders, stg_customers).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        date_key(F.col("purchase_date")).alias("purchase_date_key"),
        "purchase_date",
        "order_approved_at",
        "delivered_customer_date",
        "estimated_delivery_date",
        "is_late",
        "delivery_days",
    )


def fact_order_items(stg_order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of known orders with the person key of their order (repeated lines stay)."""
    return stg_order_items.join(orders.select("order_id", "customer_unique_id"), "order_id", "inner").select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id", "price", "freight_value"
    )


def fact_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews, no join: reviews of unknown or rejected orders survive."""
    return stg_reviews.select("review_id", "order_id", "review_score", "review_creation_date")


def report_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their buyer's most recent location, first delivered purchase date
    and purchase month: the order-level frame every report slices.

    Every order's person is in the customer dimension, so the join keeps all orders.
    """
    people = customers.select(
        "customer_unique_id",
        F.col("most_recent_customer_state").alias("customer_state"),
        F.col("most_recent_customer_city").alias("customer_city"),
        "first_order_date",
    )
    return (
        orders.select("order_id", "customer_unique_id", "order_status", "purchase_date", "is_late", "delivery_days")
        .join(people, "customer_unique_id", "left")
        .withColumn("year_month", date_attribute("year_month", F.col("purchase_date")))
    )


def report_lines(items: DataFrame, orders_view: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines carrying every attribute a slicer or grouping can ask for: the
    order's status, dates, delivery figures and buyer location, the product category
    and the seller location. Unknown products and sellers give NULL attributes.

    Stored once per refresh, it turns every slicer into a filter on one table and
    every grouping into a column, so report queries run without joining the line
    fact to four other tables each time.

    Products and sellers have one row per id. Grouping by it says so to Spark, which then
    leaves out the joins whose columns a query doesn't read. The join on ``order_id`` comes
    last: only narrow lines are shuffled by product, and what follows per order needs no
    further shuffle.
    """
    return _described_lines(items, products, sellers).join(orders_view, "order_id", "inner")


def _described_lines(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    categories = products.groupBy("product_id").agg(F.max("category").alias("category"))
    places = sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"), F.max("seller_city").alias("seller_city"))
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return lines.join(categories, "product_id", "left").join(places, "seller_id", "left")


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: its reviews, their scores' sum, how many distinct review ids no other order
    has, and the ids that it shares with other orders."""
    same_id = Window.partitionBy("review_id")
    shared = F.min("order_id").over(same_id) < F.max("order_id").over(same_id)
    first = F.row_number().over(same_id.orderBy("order_id")) == 1
    marked = reviews.select("order_id", "review_id", "review_score", shared.alias("_shared"), first.alias("_first"))
    known = F.col("review_id").isNotNull()
    return marked.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum("review_score").alias("review_score"),
        F.count_if(known & ~F.col("_shared") & F.col("_first")).alias("own_reviews"),
        F.collect_set(F.when(F.col("_shared"), F.col("review_id"))).alias("shared_reviews"),
    )


def report_rows(items: DataFrame, orders_view: DataFrame, products: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Both reporting views in one table to store: the rows of ``report_lines``, and one row
    without a line (``is_line`` NULL) for each order that has none.

    All parts meet on ``order_id``, so each is shuffled once. ``ORDER_MARKS`` and the order's
    review totals spare the reports that shuffle later.
    """
    lines = _described_lines(items, products, sellers).withColumn("is_line", F.lit(True))
    rows = orders_view.join(review_totals(reviews), "order_id", "left").join(lines, "order_id", "left")
    content = ("order_item_id", "product_id", "seller_id", "price", "freight_value")

    def first(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy("order_id", *keys).orderBy(*content)) == 1

    return rows.select("*", *(first(*keys).alias(mark) for mark, keys in ORDER_MARKS.items()))


def views_of(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The order view and the line view of stored ``report_rows``."""
    of_lines = {"order_item_id", "product_id", "seller_id", "price", "freight_value", "category", "seller_state", "seller_city"}
    orders = rows.where("first_of_order").drop("is_line", *of_lines, *ORDER_MARKS)
    return orders, rows.where("is_line").drop("is_line")


@dataclass(frozen=True)
class Warehouse:
    """The seven warehouse tables, the two reporting views and the calendar bounds.

    ``views_by_month`` says that the views are stored tables partitioned by purchase month,
    so that reading a period from them is cheaper than joining the facts.
    """

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    fact_reviews: DataFrame
    calendar: Period = DEFAULT_CALENDAR
    report_orders: DataFrame | None = None
    report_lines: DataFrame | None = None
    views_by_month: bool = False

    def __post_init__(self) -> None:
        if self.report_orders is None:
            object.__setattr__(self, "report_orders", report_orders(self.fact_orders, self.dim_customer))
        if self.report_lines is None:
            object.__setattr__(
                self,
                "report_lines",
                report_lines(self.fact_order_items, self.report_orders, self.dim_product, self.dim_seller),
            )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def views(self) -> dict[str, DataFrame]:
        return {"report_orders": self.report_orders, "report_lines": self.report_lines}


WAREHOUSE_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_seller",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
)


def build_warehouse(spark: SparkSession, staged: StagedTables, calendar: Period = DEFAULT_CALENDAR) -> Warehouse:
    """All seven tables from the staging layer (lazy); the line fact reads the order fact."""
    orders = fact_orders(staged.stg_orders, staged.stg_customers)
    customers = dim_customer(staged.stg_customers, staged.stg_orders)
    products = dim_product(staged.stg_products)
    sellers = dim_seller(staged.stg_sellers)
    orders_view = report_orders(orders, customers)
    # The order view has one row per order of the order fact, so staged lines joined
    # to it are exactly the line fact's rows: one join fewer than via the line fact.
    lines_view = report_lines(staged.stg_order_items, orders_view, products, sellers)
    return Warehouse(
        dim_date=dim_date(spark, calendar),
        dim_customer=customers,
        dim_product=products,
        dim_seller=sellers,
        fact_orders=orders,
        fact_order_items=fact_order_items(staged.stg_order_items, orders),
        fact_reviews=fact_reviews(staged.stg_reviews),
        calendar=calendar,
        report_orders=orders_view,
        report_lines=lines_view,
    )


_PLANNED: dict[tuple, tuple[RawTables, Warehouse]] = {}


def warehouse_from_exports(spark: SparkSession, folder: str, calendar: Period = DEFAULT_CALENDAR) -> Warehouse:
    """A lazy warehouse planned straight from the Parquet exports in ``folder``.

    Queries over it read only the columns and rows they need from the exports; a
    stored warehouse (see ``plans.pipeline``) is the production path. The plan is
    reused while the raw plan is (that is, while the export files are unchanged).
    """
    raw = raw_from_folder(spark, folder)
    key = (id(spark), folder.rstrip("/"), calendar)
    cached = _PLANNED.get(key)
    if cached is not None and cached[0] is raw:
        return cached[1]
    wh = build_warehouse(spark, stage(raw), calendar)
    _PLANNED[key] = (raw, wh)
    return wh
