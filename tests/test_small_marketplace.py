"""Every report figure of one small made-up marketplace, worked out by hand.

Six orders: o1 and o2 by u1 (SP), 5 and 16 days on the way, the second late; o3 by u2 and o5
by u3 (RJ), 2 and 5 days; o4 cancelled; o6, of the partial last month, unavailable. Seller s1
sells toys (100 and 200 delivered), s2 books (50 and 70); freight is a tenth of the price.
"""

from dataclasses import replace

import pytest

from marketlens.operators import quality
from marketlens.operators.staging import stage
from marketlens.operators.warehouse import build_warehouse
from marketlens.params import Filters, Period
from marketlens.plans import business, reports, slicing
from marketlens.plans.measures import kpi_table
from tests import builders as b

PERIOD = Period.of("2017-03-01", "2017-04-30")


@pytest.fixture(scope="module")
def raw(spark):
    return b.raw_tables(
        spark,
        orders=[
            b.order("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-15 09:00:00", "2017-03-20 00:00:00"),
            b.order("o2", "c2", "delivered", "2017-03-20 10:00:00", "2017-04-05 10:00:00", "2017-03-30 00:00:00"),
            b.order("o3", "c3", "delivered", "2017-04-02 10:00:00", "2017-04-04 10:00:00"),
            b.order("o4", "c4", "canceled", "2017-04-10 10:00:00"),
            b.order("o5", "c5", "delivered", "2017-04-15 10:00:00", "2017-04-20 10:00:00"),
            b.order("o6", "c6", "unavailable", "2017-05-10 10:00:00"),
        ],
        customers=[b.customer(f"c{i + 1}", person, state) for i, (person, state) in enumerate([("u1", " sp "), ("u1", "SP"), ("u2", "RJ"), ("u3", "RJ"), ("u3", "RJ"), ("u4", "MG")])],
        items=[
            b.item("o1", 1, "p1", "s1", 100, 10), b.item("o1", 2, "p2", "s2", 50, 5), b.item("o2", 1, "p1", "s1", 200, 20), b.item("o3", 1, "p2", "s2", 70, 7),
            b.item("o4", 1, "p1", "s1", 40, 4), b.item("o4", 1, "p1", "s1", 40, 4), b.item("o3", 2, "p2", "s2", 0, 7),
        ],
        products=[b.product("p1", "toys"), b.product("p2", "books")],
        sellers=[b.seller("s1", "sp "), b.seller("s2", "MG")],
        reviews=[b.review(f"r{i + 1}", order, score) for i, (order, score) in enumerate([("o1", 5), ("o2", 1), ("o3", 4), ("o5", 3), ("o4", 2), ("o4", 9)])],
    )


@pytest.fixture(scope="module")
def staged(raw):
    return stage(raw)


@pytest.fixture(scope="module")
def wh(spark, staged):
    return build_warehouse(spark, staged, Period.of("2017-01-01", "2017-12-31"))


def rows(df):
    return [tuple(float(v) if type(v).__name__ == "Decimal" else v for v in row) for row in df.collect()]


def test_staged_tables(staged):
    lines = sorted(rows(staged.stg_order_items.select("order_id", "order_item_id", "price")))
    assert lines == [("o1", 1, 100.0), ("o1", 2, 50.0), ("o2", 1, 200.0), ("o3", 1, 70.0), ("o4", 1, 40.0), ("o4", 1, 40.0)]
    assert sorted(rows(staged.stg_customers.select("customer_id", "customer_state")))[:3] == [("c1", "SP"), ("c2", "SP"), ("c3", "RJ")]
    assert sorted(rows(staged.stg_sellers.select("seller_id", "seller_state"))) == [("s1", "SP"), ("s2", "MG")]
    assert sorted(rows(staged.stg_reviews.select("review_id", "review_score"))) == [("r1", 5), ("r2", 1), ("r3", 4), ("r4", 3), ("r5", 2)]


def test_load_checks(staged, wh):
    assert rows(quality.customer_key_check(staged, wh)) == [(6, 4)]
    (repeated,) = quality.duplicate_order_lines(staged.stg_order_items).collect()
    assert tuple(repeated)[:2] == ("o4", 1)
    assert rows(quality.review_coverage_monitor(wh)) == [(4, 4, 100.0, 99.33, False)]


BUSINESS = {
    "headline_all_time": [(420.0, 4, 3, 140.0, 2)],
    "category_mix": [("toys", 300.0, 2, 2, 150.0, 71.4, 10.0), ("books", 120.0, 2, 2, 60.0, 28.6, 10.0)],
    "repeat_rate_lifetime": [(2, 1, 50.0)],
    "repeat_rate_period": [(2, 1, 50.0)],
    "new_vs_returning": [(2, 2, 0)],
    "top_sellers": [("s1", "SP", 300.0, 2), ("s2", "MG", 120.0, 2)],
    # One of the five orders of the period, and one of the four that have lines.
    "cancellation_rates": [(20.0, 25.0)],
    "late_rate_by_state": [("SP", 2, 10.5, 50.0), ("RJ", 2, 3.5, 0.0)],
    "monthly_delivery_trend": [("2017-03", 2, 10.5, 50.0), ("2017-04", 2, 3.5, 100.0)],
}


@pytest.mark.parametrize("name", BUSINESS)
def test_business_query(wh, name):
    period = () if name in ("headline_all_time", "repeat_rate_lifetime") else (PERIOD,)
    assert rows(getattr(business, name)(wh, *period)) == BUSINESS[name]


REPORTS = {
    # February and March together sold for 350.
    "executive_cards": [(420.0, 3, 140.0, 2, 0.75, 0.2)],
    "executive_top_categories": [("toys", 300.0, 1), ("books", 120.0, 2)],
    "category_freight": [("toys", 300.0, 0.1), ("books", 120.0, 0.1)],
    "customer_top_states": [("SP", 350.0, 1), ("RJ", 70.0, 2)],
    "customer_region_detail": [("SP", 350.0, 1, 350.0, 175.0), ("RJ", 70.0, 1, 70.0, 70.0)],
    "seller_cards": [(2, 1.0, 3.25, 0.25)],
    "delivery_cards": [(7.0, 0.75, 0.25, 3.25, 1.0)],
    "delivery_monthly": [("2017-03", 10.5, 0.5), ("2017-04", 3.5, 1.0)],
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_dataset(wh, name):
    assert rows(getattr(reports, name)(wh, Filters(period=PERIOD))) == REPORTS[name]


def test_measures_by_seller(wh):
    measures = ["freight_cost_ratio", "orders_per_customer", "revenue_per_customer", "total_sellers", "avg_seller_delivery_days", "reviewed_orders"]
    assert rows(kpi_table(wh, measures, [], Filters(period=PERIOD))) == [(0.1, 1.5, 210.0, 2, pytest.approx(23 / 3), 3)]
    assert sorted(rows(kpi_table(wh, measures, ["seller_id"], Filters(period=PERIOD)))) == [("s1", 0.1, 2.0, 300.0, 1, 10.5, 2), ("s2", 0.1, 1.0, 60.0, 1, 3.5, 2)]


def test_partial_month_is_left_out(wh):
    months = slicing.exclude_partial_month(wh, wh.report_orders.select("year_month").distinct())
    assert sorted(rows(months)) == [("2017-03",), ("2017-04",)]
