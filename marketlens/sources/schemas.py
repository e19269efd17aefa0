"""Declared schemas of the eight raw marketplace exports (never inferred)."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
_S, _I, _T = StringType(), IntegerType(), TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "order_headers": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _T),
        ("order_approved_at", _T),
        ("order_delivered_carrier_date", _T),
        ("order_delivered_customer_date", _T),
        ("order_estimated_delivery_date", _T),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _T),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_photos_qty", _I),
        ("product_weight_g", MONEY),
        ("product_length_cm", MONEY),
        ("product_height_cm", MONEY),
        ("product_width_cm", MONEY),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _T),
        ("review_answer_timestamp", _T),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", MONEY),
    ),
    "category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}
