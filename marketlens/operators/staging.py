"""Staging: clean the raw exports and quarantine rows that break a rule.

Each guard is a plain predicate; rows it rejects go to a quarantine table with the
offending values and a reason, the rest are cleaned. All functions are lazy
``DataFrame -> DataFrame`` transformations with no shuffle except the product
lookup, whose translation side is a fixed list of category names.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.raw import RawTables

UNCATEGORISED = "Uncategorised"


def _delivered_before_purchase() -> Column:
    # NULL on either side compares to NULL, which is neither rejected nor kept out.
    return F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")


def orders_rejected(order_headers: DataFrame) -> DataFrame:
    """Orders delivered strictly before they were purchased (full timestamps)."""
    return order_headers.where(_delivered_before_purchase()).select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        F.lit("delivered_before_purchase").alias("rejection_reason"),
    )


def _stage_orders(order_headers: DataFrame, status: Column) -> DataFrame:
    # order_id is unique in the export, so "order_id not among the rejected" is the
    # complement of the rejection predicate on the same row: no anti join is needed.
    kept = order_headers.where(~F.coalesce(_delivered_before_purchase(), F.lit(False)))
    delivered = F.col("order_delivered_customer_date")
    purchase_date = F.to_date("order_purchase_timestamp")
    delivered_date = F.to_date(delivered)
    return kept.select(
        "order_id",
        "customer_id",
        status.alias("order_status"),
        purchase_date.alias("purchase_date"),
        "order_approved_at",
        delivered_date.alias("delivered_customer_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"),
        # Late compares timestamps: noon on the day of a midnight estimate is late.
        F.when(delivered > F.col("order_estimated_delivery_date"), 1).otherwise(0).cast("int").alias("is_late"),
        F.datediff(delivered_date, purchase_date).cast("int").alias("delivery_days"),
    )


def stg_orders(order_headers: DataFrame) -> DataFrame:
    """Orders that were not rejected, times reduced to dates, lateness and delivery days.

    The status is kept exactly as exported; every status is kept.
    """
    return _stage_orders(order_headers, F.col("order_status"))


def stg_orders_normalised_status(order_headers: DataFrame) -> DataFrame:
    """As ``stg_orders`` with the status trimmed and lower-cased ('Delivered ' -> 'delivered')."""
    return _stage_orders(order_headers, F.lower(F.trim(F.col("order_status"))))


def order_items_rejected(order_items: DataFrame) -> DataFrame:
    """Lines with a zero or negative price (repeated rows stay repeated)."""
    return order_items.where(F.col("price") <= 0).select(
        "order_id", "order_item_id", "price", F.lit("non_positive_price").alias("rejection_reason")
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Lines with a positive price; no deduplication, every row is one unit sold."""
    return order_items.where(F.col("price") > 0).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    """Buyer records with the city trimmed and the state trimmed and upper-cased."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        F.trim("customer_city").alias("customer_city"),
        F.upper(F.trim("customer_state")).alias("customer_state"),
    )


def _first_non_blank(*cols: Column) -> Column:
    return F.coalesce(*[F.nullif(F.trim(c), F.lit("")) for c in cols])


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with a reporting category: English name, else source name, else 'Uncategorised'.

    The translation matches the exact source name (no trimming or case folding).
    """
    translation = category_translation.select(
        F.col("product_category_name").alias("_source_name"),
        F.col("product_category_name_english").alias("_english_name"),
    )
    joined = products.join(translation, products["product_category_name"] == translation["_source_name"], "left")
    return joined.select(
        "product_id",
        _first_non_blank(F.col("_english_name"), F.col("product_category_name"), F.lit(UNCATEGORISED)).alias(
            "category"
        ),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with the city trimmed and the state trimmed and upper-cased."""
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        F.trim("seller_city").alias("seller_city"),
        F.upper(F.trim("seller_state")).alias("seller_state"),
    )


def reviews_rejected(order_reviews: DataFrame) -> DataFrame:
    """Reviews whose score lies outside 1 to 5 (NULL scores are not rejected)."""
    score = F.col("review_score")
    return order_reviews.where((score < 1) | (score > 5)).select(
        "review_id", "order_id", "review_score", F.lit("score_out_of_range").alias("rejection_reason")
    )


def stg_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews scored 1 to 5 with the creation time reduced to a date; nothing deduplicated."""
    return order_reviews.where(F.col("review_score").between(1, 5)).select(
        "review_id", "order_id", "review_score", F.to_date("review_creation_date").alias("review_creation_date")
    )


@dataclass(frozen=True)
class StagedTables:
    """The six clean tables and three quarantine tables."""

    orders_rejected: DataFrame
    stg_orders: DataFrame
    order_items_rejected: DataFrame
    stg_order_items: DataFrame
    stg_customers: DataFrame
    stg_products: DataFrame
    stg_sellers: DataFrame
    reviews_rejected: DataFrame
    stg_reviews: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def stage(raw: RawTables, normalise_status: bool = False) -> StagedTables:
    """All nine staging tables from the raw exports (lazy)."""
    orders = stg_orders_normalised_status if normalise_status else stg_orders
    return StagedTables(
        orders_rejected=orders_rejected(raw.order_headers),
        stg_orders=orders(raw.order_headers),
        order_items_rejected=order_items_rejected(raw.order_items),
        stg_order_items=stg_order_items(raw.order_items),
        stg_customers=stg_customers(raw.customers),
        stg_products=stg_products(raw.products, raw.category_translation),
        stg_sellers=stg_sellers(raw.sellers),
        reviews_rejected=reviews_rejected(raw.order_reviews),
        stg_reviews=stg_reviews(raw.order_reviews),
    )
