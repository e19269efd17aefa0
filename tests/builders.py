"""Small hand-built marketplace exports for edge-case tests.

Every id, name and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators.staging import stage
from marketlens.operators.warehouse import build_warehouse
from marketlens.params import Period
from marketlens.sources.raw import RawTables
from marketlens.sources.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def order(order_id, customer_id, status, purchased, delivered=None, estimate=None):
    purchased = ts(purchased)
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_approved_at": purchased,
        "order_delivered_customer_date": ts(delivered) if delivered else None,
        "order_estimated_delivery_date": ts(estimate) if estimate else purchased + dt.timedelta(days=20),
    }


def customer(customer_id, person, state="SP", city="sao paulo"):
    return {
        "customer_id": customer_id,
        "customer_unique_id": person,
        "customer_zip_code_prefix": "01001",
        "customer_city": city,
        "customer_state": state,
    }


def item(order_id, n, product="p1", seller="s1", price=10, freight=1):
    return {
        "order_id": order_id,
        "order_item_id": n,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": None,
        "price": money(price),
        "freight_value": money(freight),
    }


def product(product_id, category="cama_mesa_banho"):
    return {"product_id": product_id, "product_category_name": category}


def seller(seller_id, state="SP"):
    return {"seller_id": seller_id, "seller_zip_code_prefix": "01001", "seller_city": "sao paulo", "seller_state": state}


def review(review_id, order_id, score, created="2017-03-20 00:00:00"):
    return {"review_id": review_id, "order_id": order_id, "review_score": score, "review_creation_date": ts(created)}


def translation(source, english):
    return {"product_category_name": source, "product_category_name_english": english}


_KEYS = {
    "orders": "order_headers",
    "items": "order_items",
    "customers": "customers",
    "products": "products",
    "sellers": "sellers",
    "reviews": "order_reviews",
    "translations": "category_translation",
}


def raw_tables(spark, **tables) -> RawTables:
    frames = {}
    given = {_KEYS[k]: v for k, v in tables.items()}
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in given.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return RawTables(**frames)


def warehouse(spark, calendar=Period.of("2016-01-01", "2018-12-31"), **tables):
    return build_warehouse(spark, stage(raw_tables(spark, **tables)), calendar)


def one(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()
