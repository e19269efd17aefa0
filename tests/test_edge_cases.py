"""Hand-built cases for the rules that are easy to get wrong (all data made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import quality, staging
from marketlens.operators.warehouse import dim_date
from marketlens.params import Filters, Period
from marketlens.plans import analyses, business, reports
from marketlens.plans.measures import Settings, kpi_table
from tests.builders import (
    customer,
    item,
    one,
    order,
    product,
    raw_tables,
    review,
    seller,
    translation,
    warehouse,
)

MARCH = Period.of("2017-03-01", "2017-03-31")


def test_delivery_before_purchase_is_rejected_on_full_timestamps(spark):
    raw = raw_tables(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-01 10:00:00", "2017-03-01 09:00:00"),
            order("o2", "c2", "delivered", "2017-03-01 10:00:00", "2017-03-01 10:00:00"),
            order("o3", "c3", "shipped", "2017-03-01 10:00:00"),
        ],
    )
    staged = staging.stage(raw)
    assert [r.order_id for r in staged.orders_rejected.collect()] == ["o1"]
    assert one(staged.orders_rejected)["rejection_reason"] == "delivered_before_purchase"
    assert sorted(r.order_id for r in staged.stg_orders.collect()) == ["o2", "o3"]


def test_lateness_compares_timestamps_and_days_are_date_differences(spark):
    raw = raw_tables(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-01 23:00:00", "2017-03-10 12:00:00", "2017-03-10 00:00:00"),
            order("o2", "c2", "delivered", "2017-03-01 08:00:00", None, "2017-03-10 00:00:00"),
        ],
    )
    rows = {r.order_id: r for r in staging.stage(raw).stg_orders.collect()}
    assert rows["o1"].is_late == 1 and rows["o1"].delivery_days == 9
    assert rows["o2"].is_late == 0 and rows["o2"].delivery_days is None


def test_delivered_order_without_delivery_time_counts_on_time_but_not_in_days(spark):
    wh = warehouse(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-01 08:00:00", "2017-03-05 08:00:00", "2017-03-10 00:00:00"),
            order("o2", "c2", "delivered", "2017-03-02 08:00:00", None, "2017-03-10 00:00:00"),
        ],
        customers=[customer("c1", "u1"), customer("c2", "u2")],
    )
    row = one(business.delivery_headline(wh, MARCH))
    assert row["average_delivery_days"] == 4.0
    assert row["on_time_delivery_rate_pct"] == 100.0


def test_null_prices_and_scores_are_neither_kept_nor_rejected(spark):
    raw = raw_tables(
        spark,
        items=[item("o1", 1, price=-1), item("o1", 2, price=0), item("o1", 3, price=None), item("o1", 4, price=5)],
        reviews=[review(f"r{i}", "o1", s) for i, s in enumerate([0, 1, 5, 6, None])],
    )
    staged = staging.stage(raw)
    recon = {r.table_name: r for r in quality.load_reconciliation(raw, staged).collect()}
    assert (recon["order_items"].staged, recon["order_items"].rejected, recon["order_items"].unaccounted) == (1, 2, 1)
    assert (recon["reviews"].staged, recon["reviews"].rejected, recon["reviews"].unaccounted) == (2, 2, 1)
    counts = {r.check_name: r.row_count for r in quality.rejection_counts(staged).collect()}
    assert counts == {"orders_rejected": 0, "order_items_rejected": 2, "reviews_rejected": 2}


def test_category_resolution(spark):
    raw = raw_tables(
        spark,
        products=[
            product("p1", "beleza_saude"),
            product("p2", "sem_traducao"),
            product("p3", "traducao_vazia"),
            product("p4", "   "),
            product("p5", None),
            product("p6", "beleza_saude "),
        ],
        translations=[translation("beleza_saude", "health_beauty"), translation("traducao_vazia", " ")],
    )
    got = {r.product_id: r.category for r in staging.stage(raw).stg_products.collect()}
    assert got == {
        "p1": "health_beauty",
        "p2": "sem_traducao",
        "p3": "traducao_vazia",
        "p4": "Uncategorised",
        "p5": "Uncategorised",
        "p6": "beleza_saude",
    }
    assert one(quality.missing_category_count(raw.products))["missing_category_count"] == 2


def test_rejected_order_drops_its_line_but_keeps_its_review(spark):
    wh = warehouse(
        spark,
        orders=[order("o1", "c1", "delivered", "2017-03-01 10:00:00", "2017-03-01 09:00:00")],
        customers=[customer("c1", "u1")],
        items=[item("o1", 1)],
        reviews=[review("r1", "o1", 4)],
    )
    assert wh.fact_order_items.count() == 0
    assert wh.fact_reviews.count() == 1
    assert one(business.delivery_headline(wh, MARCH))["average_review_score"] is None


def test_latest_location_breaks_same_day_ties_by_order_id(spark):
    wh = warehouse(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-01 20:00:00", "2017-03-05 10:00:00"),
            order("o2", "c2", "canceled", "2017-03-01 08:00:00"),
        ],
        customers=[customer("c1", "u1", state="RJ"), customer("c2", "u1", state=" mg ")],
    )
    row = one(wh.dim_customer)
    assert row["most_recent_customer_state"] == "MG"
    assert row["first_order_date"] == dt.date(2017, 3, 1)


def _t5(spark):
    return warehouse(
        spark,
        orders=[
            order("o1", "c1", "canceled", "2017-01-10 10:00:00"),
            order("o2", "c2", "delivered", "2017-02-10 10:00:00", "2017-02-15 10:00:00"),
            order("o3", "c3", "delivered", "2017-03-10 10:00:00", "2017-03-15 10:00:00"),
            order("o4", "c4", "canceled", "2017-03-11 10:00:00"),
        ],
        customers=[customer("c1", "u1"), customer("c2", "u1"), customer("c3", "u1"), customer("c4", "u2")],
        items=[item("o1", 1), item("o2", 1), item("o3", 1), item("o4", 1)],
    )


def test_new_then_returning_and_repeat_only_over_the_quarter(spark):
    wh = _t5(spark)
    quarter = Period.of("2017-01-01", "2017-03-31")
    monthly = {r.year_month: r for r in business.new_vs_returning_monthly(wh, quarter).collect()}
    assert (monthly["2017-02"].new_customers, monthly["2017-03"].returning_customers) == (1, 1)
    cards = one(kpi_table(wh, ["active_customers", "repeat_customers"], [], Filters(period=quarter)))
    assert cards == {"active_customers": 1, "repeat_customers": 1}
    by_month = kpi_table(wh, ["repeat_customers"], ["year_month"], Filters(period=quarter)).collect()
    assert all(r.repeat_customers == 0 for r in by_month)
    people = {r.customer_unique_id: r.first_order_date for r in wh.dim_customer.collect()}
    assert people == {"u1": dt.date(2017, 2, 10), "u2": None}


def _revenue_months(spark, amounts: dict[str, float]):
    orders, items, customers = [], [], []
    for i, (day, price) in enumerate(amounts.items()):
        orders.append(order(f"o{i}", f"c{i}", "delivered", f"{day} 10:00:00", f"{day} 18:00:00"))
        customers.append(customer(f"c{i}", f"u{i}"))
        items.append(item(f"o{i}", 1, price=price))
    return warehouse(spark, orders=orders, items=items, customers=customers, products=[product("p1")])


def test_trend_lags_to_the_previous_month_with_sales(spark):
    wh = _revenue_months(spark, {"2017-01-15": 100, "2017-03-15": 150})
    trend = {r.year_month: r for r in business.monthly_revenue_trend(wh, Period.of("2017-01-01", "2017-03-31")).collect()}
    assert trend["2017-03"].revenue_mom_pct == 50.0
    m06 = {
        r.year_month: r.revenue_mom_change
        for r in kpi_table(wh, ["revenue_mom_change"], ["year_month"], Filters(period=Period.of("2017-01-01", "2017-03-31"))).collect()
    }
    assert m06["2017-03"] is None
    assert m06["2017-02"] == -1.0


def test_month_shift_of_a_whole_month_reaches_the_month_end(spark):
    wh = _revenue_months(spark, {"2017-05-31": 40, "2017-05-15": 60, "2017-06-10": 100})
    june = Period.of("2017-06-01", "2017-06-30")
    prev = one(kpi_table(wh, ["revenue_previous_month"], [], Filters(period=june)))["revenue_previous_month"]
    assert prev == 100.0
    total = one(business.category_mom_total(wh, june))
    assert total["revenue_mom_pct_material"] == round(100 * (100 - 60) / 60, 1)


def test_materiality_and_review_minimum_are_inclusive(spark):
    orders, items, customers, products = [], [], [], [product("pa", "a"), product("pb", "b")]
    for i, (prod, may, june) in enumerate([("pa", 10000, 49999.99), ("pb", 10000, 50000.00)]):
        for month, price in (("05", may), ("06", june)):
            oid = f"o{prod}{month}"
            orders.append(order(oid, f"c{oid}", "delivered", f"2017-{month}-10 10:00:00", f"2017-{month}-12 10:00:00"))
            customers.append(customer(f"c{oid}", f"u{i}"))
            items.append(item(oid, 1, product=prod, price=price))
    wh = warehouse(spark, orders=orders, items=items, customers=customers, products=products)
    june = Period.of("2017-06-01", "2017-06-30")
    got = {r.category: r.revenue_mom_pct_material for r in business.category_mom_material(wh, june).collect()}
    assert got["a"] is None and got["b"] == 400.0
    m07 = {r.category: r.revenue_mom_change_material
           for r in kpi_table(wh, ["revenue_mom_change_material"], ["category"], Filters(period=june)).collect()}
    assert m07["a"] is None and m07["b"] == 4.0


def test_review_minimum_suppresses_the_score_not_the_row(spark):
    orders, items, customers, reviews = [], [], [], []
    for s, n in (("s19", 19), ("s20", 20)):
        for k in range(n):
            oid = f"{s}-{k}"
            orders.append(order(oid, f"c{oid}", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"))
            customers.append(customer(f"c{oid}", f"u{oid}"))
            items.append(item(oid, 1, seller=s))
            reviews.append(review(f"r{oid}", oid, 4))
    wh = warehouse(spark, orders=orders, items=items, customers=customers, reviews=reviews,
                   sellers=[seller("s19"), seller("s20")])
    got = {r.seller_id: r for r in reports.seller_quality(wh, Filters(period=MARCH)).collect()}
    assert got["s19"].avg_seller_review_score is None and got["s19"].review_count == 19
    assert got["s20"].avg_seller_review_score == 4.0
    assert [r.seller_id for r in business.worst_sellers(wh, MARCH).collect()] == ["s20"]


def test_category_with_only_prior_revenue(spark):
    orders = [
        order("o1", "c1", "delivered", "2017-05-10 10:00:00", "2017-05-12 10:00:00"),
        order("o2", "c2", "delivered", "2017-06-10 10:00:00", "2017-06-12 10:00:00"),
    ]
    wh = warehouse(
        spark,
        orders=orders,
        customers=[customer("c1", "u1"), customer("c2", "u2")],
        items=[item("o1", 1, product="pa", price=70000), item("o2", 1, product="pb", price=60000)],
        products=[product("pa", "a"), product("pb", "b")],
    )
    june = Period.of("2017-06-01", "2017-06-30")
    assert [r.category for r in business.category_mom_material(wh, june).collect()] == ["b"]
    got = {r.category: r for r in kpi_table(
        wh, ["revenue_mom_change", "revenue_mom_change_material"], ["category"], Filters(period=june)).collect()}
    assert got["a"].revenue_mom_change == -1.0 and got["a"].revenue_mom_change_material is None


def test_no_deliveries_and_no_late_reviews_give_null(spark):
    wh = warehouse(
        spark,
        orders=[order("o1", "c1", "shipped", "2017-03-10 10:00:00")],
        customers=[customer("c1", "u1")],
        items=[item("o1", 1)],
    )
    cards = one(kpi_table(wh, ["late_delivery_rate", "late_delivery_review_gap", "total_orders"], [], Filters(period=MARCH)))
    assert cards == {"late_delivery_rate": None, "late_delivery_review_gap": None, "total_orders": 0}
    assert one(business.review_gap(wh, MARCH))["late_delivery_review_gap"] is None


def test_bridge_counts_an_order_once_per_seller_and_once_in_total(spark):
    wh = warehouse(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"),
            order("o2", "c2", "delivered", "2017-03-11 10:00:00", "2017-03-12 10:00:00"),
            order("o3", "c3", "delivered", "2017-03-11 10:00:00", "2017-03-12 10:00:00"),
        ],
        customers=[customer("c1", "u1"), customer("c2", "u2"), customer("c3", "u3")],
        items=[item("o1", 1, seller="A"), item("o1", 2, seller="A"), item("o1", 3, seller="B"),
               item("o2", 1, seller="C"), item("o3", 1, seller="C")],
        reviews=[review("r1", "o1", 4), review("shared", "o2", 1), review("shared", "o3", 5)],
        sellers=[seller("A"), seller("B"), seller("C")],
    )
    f = Filters(period=MARCH)
    by_seller = {r.seller_id: r for r in kpi_table(
        wh, ["seller_review_count", "avg_seller_review_score"], ["seller_id"], f, Settings(min_reviews=1)).collect()}
    assert by_seller["A"].seller_review_count == 1 and by_seller["B"].seller_review_count == 1
    assert by_seller["C"].seller_review_count == 1 and by_seller["C"].avg_seller_review_score == 3.0
    assert one(kpi_table(wh, ["seller_review_count"], [], f))["seller_review_count"] == 2


def test_ties_at_the_cut(spark):
    orders, items, customers = [], [], []
    revenues = [200, 190, 180, 170, 160, 150, 140, 130, 120, 110, 110, 100]
    for i, price in enumerate(revenues):
        oid = f"o{i}"
        orders.append(order(oid, f"c{i}", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"))
        customers.append(customer(f"c{i}", f"u{i}"))
        items.append(item(oid, 1, seller=f"s{i:02d}", price=price))
    wh = warehouse(spark, orders=orders, items=items, customers=customers)
    total = sum(revenues)
    q12 = one(business.seller_concentration(wh, MARCH))
    assert q12["top_10_seller_revenue_share_pct"] == round(100 * sum(revenues[:10]) / total, 1)
    m25 = one(kpi_table(wh, ["top10_seller_revenue_share"], [], Filters(period=MARCH)))
    assert abs(m25["top10_seller_revenue_share"] - sum(revenues[:11]) / total) < 1e-12
    assert reports.seller_top(wh, Filters(period=MARCH), n=10).count() == 11


def test_category_share_clears_only_the_category_slicer(spark):
    wh = warehouse(
        spark,
        orders=[order("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00")],
        customers=[customer("c1", "u1")],
        items=[item("o1", 1, product="pa", price=30), item("o1", 2, product="pb", price=70)],
        products=[product("pa", "a"), product("pb", "b")],
    )
    row = one(kpi_table(wh, ["category_revenue_share"], [], Filters(period=MARCH, categories=["a"])))
    assert abs(row["category_revenue_share"] - 0.3) < 1e-12


def test_order_level_measures_ignore_line_slicers(spark, sf001):
    from marketlens.operators.warehouse import warehouse_from_exports

    wh = warehouse_from_exports(spark, sf001)
    order_level = ["average_delivery_days", "on_time_delivery_rate", "late_delivery_rate", "average_review_score",
                   "avg_review_score_on_time", "avg_review_score_late", "late_delivery_review_gap",
                   "cancellation_rate"]
    base = one(kpi_table(wh, order_level, []))
    category = wh.dim_product.select("category").first()[0]
    sliced = one(kpi_table(wh, order_level, [], Filters(categories=[category], seller_states=["SP"])))
    assert sliced == base


def test_coverage_of_all_delivered_orders_and_of_orders_with_lines(spark):
    wh = warehouse(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"),
            order("o2", "c2", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"),
        ],
        customers=[customer("c1", "u1"), customer("c2", "u2")],
        items=[item("o1", 1)],
        reviews=[review("r1", "o1", 5)],
    )
    assert one(business.review_coverage_all_time(wh))["coverage_pct"] == 50.0
    assert one(kpi_table(wh, ["review_coverage"], [], Filters(period=MARCH)))["review_coverage"] == 1.0


def test_calendar(spark):
    cal = dim_date(spark, Period.of("2016-01-01", "2018-12-31"))
    assert cal.count() == 1096
    row = one(cal.where(F.col("date_key") == 20170101))
    assert (row["day_of_week"], row["is_weekend"], row["month_name"], row["quarter"], row["year_month"]) == (
        "Sunday", True, "January", "Q1", "2017-01")


def test_partial_last_month_is_dropped_unless_it_ends_on_a_month_end(spark):
    partial = _revenue_months(spark, {"2017-07-10": 10, "2017-08-15": 20})
    whole = _revenue_months(spark, {"2017-07-10": 10, "2017-08-31": 20})
    f = Filters(period=Period.of("2017-07-01", "2017-08-31"))
    assert [r.year_month for r in reports.executive_monthly(partial, f).collect()] == ["2017-07"]
    assert [r.year_month for r in reports.executive_monthly(whole, f).collect()] == ["2017-07", "2017-08"]


def test_rounding_is_exact_and_half_away_from_zero(spark):
    wh = warehouse(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"),
            order("o2", "c2", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"),
        ],
        customers=[customer("c1", "u1"), customer("c2", "u2")],
        items=[item("o1", 1, price=1.00), item("o2", 1, price=1.01)],
    )
    assert one(business.headline_period(wh, MARCH))["average_order_value"] == 1.01


def test_median_of_even_and_odd_counts(spark):
    wh = _revenue_months(spark, {"2017-03-01": 10, "2017-03-02": 40, "2017-03-03": 20, "2017-03-04": 30})
    row = one(analyses.median_order_value(wh, Filters(period=MARCH)))
    assert row == {"orders": 4, "mean_order_value": 25.0, "median_order_value": 25.0}
    wh = _revenue_months(spark, {"2017-03-01": 10, "2017-03-02": 40, "2017-03-03": 20})
    assert one(analyses.median_order_value(wh, Filters(period=MARCH)))["median_order_value"] == 20.0


@pytest.mark.parametrize(("equal", "larger", "median"), [(100_000, 0, 19.9), (3, 3, 60.0), (60_000, 60_001, 100.1)])
def test_median_with_very_many_equal_values(spark, equal, larger, median):
    orders = spark.range(equal).selectExpr("19.90bd as value").union(spark.range(larger).selectExpr("100.10bd as value"))
    row = one(analyses.mean_and_median(orders.selectExpr("cast(value as decimal(18,2)) as value")))
    assert (row["orders"], row["median_order_value"]) == (equal + larger, median)


def test_median_of_no_orders(spark):
    row = one(analyses.mean_and_median(spark.range(0).selectExpr("cast(id as decimal(18,2)) as value")))
    assert row == {"orders": 0, "mean_order_value": None, "median_order_value": None}


def test_trend_keeps_the_category_of_unknown_products(spark):
    # Nine tenths of the revenue come from a product that the product table lacks.
    wh = warehouse(
        spark,
        orders=[order("o1", "c1", "delivered", "2017-03-31 10:00:00", "2017-04-02 10:00:00")],
        customers=[customer("c1", "u1")],
        items=[item("o1", 1, price=90.0, product="unknown")],
    )
    rows = reports.category_top_trend(wh, Filters(period=MARCH)).collect()
    assert [(r.category, r.year_month, r.total_revenue) for r in rows] == [(None, "2017-03", 90.0)]


def test_year_on_year_by_state_compares_whole_calendar_months(spark):
    wh = _revenue_months(spark, {"2017-04-03": 10, "2017-04-20": 30, "2017-05-25": 50, "2018-05-02": 70})
    f = Filters(period=Period.of("2017-05-15", "2018-05-31"))
    rows = {r.year_month: r for r in analyses.revenue_yoy_by_month_state(wh, f).collect()}
    assert rows["2017-05"].total_revenue == 50.0 and rows["2017-05"].revenue_previous_month == 40.0
    assert rows["2018-05"].revenue_previous_year == 50.0 and rows["2018-05"].revenue_yoy_change == 0.4
    assert rows["2017-06"].total_revenue is None and rows["2017-06"].revenue_mom_change == -1.0
