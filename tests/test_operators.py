"""The slicing operators composed by hand agree with the slicer-driven measures."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.warehouse import warehouse_from_exports
from marketlens.params import Filters, Period
from marketlens.plans import business, slicing
from marketlens.plans.measures import kpi_table, measure, share_of_total, shift_period, suppress_below, top_n_members, with_totals


@pytest.fixture(scope="module")
def wh(spark, sf01):
    return warehouse_from_exports(spark, sf01)


def test_sliced_warehouse_matches_slicers(wh):
    period = Period.of("2017-06-01", "2018-03-31")
    categories = [r.category for r in wh.dim_product.select("category").distinct().limit(5).collect()]
    sliced = slicing.slice_category(slicing.slice_customer_state(slicing.slice_period(wh, period), ["SP", "MG"]),
                                    categories)
    f = Filters(period=period, customer_states=["SP", "MG"], categories=categories)
    direct = kpi_table(wh, ["total_revenue", "units_sold", "average_delivery_days"], [], f).first()
    composed = kpi_table(sliced, ["total_revenue", "units_sold", "average_delivery_days"], [], Filters(period=None)).first()
    assert direct == composed
    lines = business.delivered_lines(sliced).agg(F.sum("price")).first()[0]
    assert float(lines) == direct.total_revenue


def test_seller_state_slice_leaves_orders_alone(wh):
    sliced = slicing.slice_seller_state(wh, ["SP"])
    assert sliced.fact_orders.count() == wh.fact_orders.count()
    assert sliced.fact_order_items.count() < wh.fact_order_items.count()


def test_bridge_is_distinct_per_group(wh):
    b = slicing.order_bridge(wh, ["seller_id"])
    assert b.count() == b.select("seller_id", "order_id").distinct().count()


def test_shift_period_by_month_equals_previous_month(wh):
    got = {r.year_month: r.revenue for r in shift_period(wh, ["year_month"], Filters(), 1).collect()}
    via = {r.year_month: r.revenue_previous_month
           for r in kpi_table(wh, ["revenue_previous_month"], ["year_month"]).collect()}
    assert got == via
    three = shift_period(wh, [], Filters(period=Period.of("2018-04-01", "2018-06-30")), 3).first().revenue
    expected = business.headline_period(wh, Period.of("2018-01-01", "2018-03-31")).first().total_revenue
    assert three == expected


def test_generic_helpers(wh):
    by_state = measure(wh, "total_revenue", ["customer_state"])
    shares = share_of_total(by_state, "value").agg(F.sum("value_share")).first()[0]
    assert abs(shares - 1) < 1e-9
    suppressed = suppress_below(by_state, "value", "value", 10_000)
    assert suppressed.where(F.col("value").isNull()).count() == by_state.where(F.col("value") < 10_000).count()
    assert top_n_members(by_state, "customer_state", "value", 3).count() >= 3
    assert top_n_members(by_state, "customer_state", "value", 3, ties=False).count() == 3
    table = with_totals(wh, ["total_revenue", "active_customers"], ["customer_state"])
    total = table.where("is_total").first()
    assert total.active_customers <= table.where("not is_total").agg(F.sum("active_customers")).first()[0]
    assert abs(total.total_revenue - table.where("not is_total").agg(F.sum("total_revenue")).first()[0]) < 1e-6
