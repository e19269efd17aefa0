"""kpi_table against brute-force pandas computations under slicers, and laws that
must hold whatever the slicers."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.warehouse import warehouse_from_exports
from marketlens.params import Filters, Period
from marketlens.plans import business, reports
from marketlens.plans.measures import MEASURE_NAMES, kpi_table


@pytest.fixture(scope="module")
def wh(spark, sf01):
    return warehouse_from_exports(spark, sf01)


@pytest.fixture(scope="module")
def frames(wh):
    orders = wh.fact_orders.toPandas()
    items = wh.fact_order_items.toPandas()
    people = wh.dim_customer.toPandas()
    products = wh.dim_product.toPandas()
    sellers = wh.dim_seller.toPandas()
    reviews = wh.fact_reviews.toPandas()
    orders = orders.merge(
        people[["customer_unique_id", "most_recent_customer_state", "first_order_date"]], on="customer_unique_id"
    ).rename(columns={"most_recent_customer_state": "customer_state"})
    orders["year_month"] = pd.to_datetime(orders["purchase_date"]).dt.strftime("%Y-%m")
    lines = (
        items.drop(columns=["customer_unique_id"])
        .merge(orders, on="order_id")
        .merge(products[["product_id", "category"]], on="product_id", how="left")
        .merge(sellers[["seller_id", "seller_state"]], on="seller_id", how="left")
    )
    lines["price"] = lines["price"].astype(float)
    return orders, lines, reviews


PERIOD = Period.of("2017-03-01", "2018-05-31")


def _slice(lines, orders, categories, states, seller_states):
    o = orders[(orders.purchase_date >= PERIOD.start) & (orders.purchase_date <= PERIOD.end)]
    if states is not None:
        o = o[o.customer_state.isin(states)]
    l = lines[lines.order_id.isin(o.order_id)]
    if categories is not None:
        l = l[l.category.isin(categories)]
    if seller_states is not None:
        l = l[l.seller_state.isin(seller_states)]
    return o, l


def _top_categories(lines, n=6):
    return list(lines.groupby("category").price.sum().sort_values(ascending=False).index[:n])


def test_line_measures_by_month_under_all_slicers(wh, frames):
    orders, lines, _ = frames
    categories = _top_categories(lines)
    states = ["SP", "RJ", "MG", "PR"]
    f = Filters(period=PERIOD, categories=categories, customer_states=states, seller_states=["SP", "PR", "RJ"])
    o, l = _slice(lines, orders, f.categories, f.customer_states, f.seller_states)
    ld = l[l.order_status == "delivered"]
    got = kpi_table(wh, ["total_revenue", "total_orders", "units_sold", "active_customers", "repeat_customers",
                         "new_customers"], ["year_month"], f).toPandas().set_index("year_month").sort_index()
    per_person = ld.groupby(["year_month", "customer_unique_id"]).agg(
        n=("order_id", "nunique"), first=("first_order_date", "first"))
    per_person = per_person.reset_index()
    per_person["new"] = per_person.apply(
        lambda r: r["first"] is not None and not pd.isna(r["first"]) and PERIOD.start <= r["first"] <= PERIOD.end
        and r["first"].strftime("%Y-%m") == r["year_month"], axis=1)
    expected = pd.DataFrame({
        "total_revenue": ld.groupby("year_month").price.sum().round(2),
        "total_orders": ld.groupby("year_month").order_id.nunique(),
        "units_sold": ld.groupby("year_month").size(),
        "active_customers": per_person.groupby("year_month").size(),
        "repeat_customers": per_person[per_person.n > 1].groupby("year_month").size(),
        "new_customers": per_person[per_person.new].groupby("year_month").size(),
    }).fillna(0).sort_index()
    assert list(got.index) == list(expected.index)
    for col in expected.columns:
        assert (got[col].round(2).values == expected[col].astype(float).round(2).values).all(), col


def test_bridge_measures_by_seller_under_category_slicer(wh, frames):
    orders, lines, reviews = frames
    categories = _top_categories(lines, 10)
    f = Filters(period=PERIOD, categories=categories)
    o, l = _slice(lines, orders, categories, None, None)
    b = l[["seller_id", "order_id", "order_status", "is_late", "delivery_days"]].drop_duplicates()
    br = b.merge(reviews, on="order_id")
    expected_count = br.groupby("seller_id").review_id.nunique()
    expected_mean = br.groupby("seller_id").review_score.mean()
    d = b[b.order_status == "delivered"]
    expected_late = d.groupby("seller_id").is_late.mean()
    got = kpi_table(wh, ["seller_review_count", "avg_seller_review_score", "seller_late_delivery_rate"],
                    ["seller_id"], f).toPandas().set_index("seller_id")
    for seller, count in expected_count.items():
        assert got.loc[seller, "seller_review_count"] == count
        score = got.loc[seller, "avg_seller_review_score"]
        if count >= 20:
            assert abs(score - expected_mean[seller]) < 1e-9
        else:
            assert pd.isna(score)
    for seller, rate in expected_late.items():
        assert abs(got.loc[seller, "seller_late_delivery_rate"] - rate) < 1e-12


def test_order_measures_repeat_across_line_groups(wh, frames):
    orders, lines, reviews = frames
    f = Filters(period=PERIOD, customer_states=["SP", "RJ"])
    got = kpi_table(wh, ["average_delivery_days", "total_revenue"], ["customer_state", "category"], f).toPandas()
    o, _ = _slice(lines, orders, None, f.customer_states, None)
    od = o[o.order_status == "delivered"]
    expected = od.groupby("customer_state").delivery_days.mean()
    for _, row in got.iterrows():
        assert abs(row.average_delivery_days - expected[row.customer_state]) < 1e-9


def test_shares_and_shifts(wh, frames):
    orders, lines, _ = frames
    categories = _top_categories(lines, 3)
    f = Filters(period=PERIOD, categories=categories)
    got = kpi_table(wh, ["category_revenue_share"], ["category"], f).toPandas().set_index("category")
    _, l_all = _slice(lines, orders, None, None, None)
    total = l_all[l_all.order_status == "delivered"].price.sum()
    for cat in categories:
        rev = l_all[(l_all.order_status == "delivered") & (l_all.category == cat)].price.sum()
        assert abs(got.loc[cat, "category_revenue_share"] - rev / total) < 1e-12

    monthly = kpi_table(wh, ["total_revenue", "revenue_previous_month", "revenue_previous_year"], ["year_month"],
                        Filters(period=PERIOD)).toPandas().set_index("year_month")
    all_months = lines[lines.order_status == "delivered"].groupby("year_month").price.sum()
    for ym, row in monthly.iterrows():
        prev = (pd.Period(ym, "M") - 1).strftime("%Y-%m")
        year = (pd.Period(ym, "M") - 12).strftime("%Y-%m")
        assert row.revenue_previous_month == pytest.approx(all_months.get(prev), nan_ok=True) or (
            pd.isna(row.revenue_previous_month) and prev not in all_months)
        assert row.revenue_previous_year == pytest.approx(all_months.get(year), nan_ok=True) or (
            pd.isna(row.revenue_previous_year) and year not in all_months)


def test_laws(wh, spark):
    f = Filters()
    detail = reports.category_detail(wh, f).where(~F.col("is_total")).agg(
        F.sum("total_revenue"), F.sum("category_revenue_share")).first()
    cards = reports.category_cards(wh, f).first()
    assert abs(detail[0] - cards.total_revenue) < 1e-6 and abs(detail[1] - 1) < 1e-9
    customers = reports.customer_cards(wh, f).first()
    assert customers.new_customers + customers.returning_customers == customers.active_customers
    for filters in (f, Filters(categories=["bed_bath_table", "health_beauty"]), Filters(customer_states=["SP"])):
        row = kpi_table(wh, ["repeat_purchase_rate", "review_coverage"], [], filters).first()
        assert row.repeat_purchase_rate is None or row.repeat_purchase_rate <= 1
        assert row.review_coverage is None or row.review_coverage <= 1
    gap = reports.delivery_review_cards(wh, f).first()
    mean = kpi_table(wh, ["average_review_score"], [], f).first()[0]
    assert gap.avg_review_score_late <= mean <= gap.avg_review_score_on_time
    plain = reports.executive_category_matrix(wh, f).where(F.col("is_total")).first()
    assert plain.total_revenue == cards.total_revenue


def test_all_measures_run_by_every_kind_of_column(wh):
    for by in ([], ["year"], ["quarter", "year"], ["customer_state"], ["seller_state"], ["category", "year_month"]):
        df = kpi_table(wh, list(MEASURE_NAMES), by, Filters())
        assert df.columns == by + list(MEASURE_NAMES)
        assert df.count() > 0


def test_results_do_not_depend_on_partitioning(spark, wh):
    before = sorted(map(tuple, business.revenue_by_customer_state(wh).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, business.revenue_by_customer_state(wh).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_strict_mode_refuses_order_measures_by_line_columns(wh):
    with pytest.raises(ValueError, match="line columns"):
        kpi_table(wh, ["average_delivery_days"], ["category"], strict=True)
    with pytest.raises(ValueError, match="unknown measures"):
        kpi_table(wh, ["no_such_measure"])
    with pytest.raises(ValueError, match="unknown grouping"):
        kpi_table(wh, ["total_revenue"], ["no_such_column"])


STATES = ["SP", "RJ", "MG", "PR", "RS", "BA", "SC"]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.one_of(st.none(), st.lists(st.sampled_from(STATES), min_size=1, max_size=3, unique=True)),
    st.one_of(st.none(), st.lists(st.sampled_from(STATES), min_size=1, max_size=3, unique=True)),
    st.integers(min_value=0, max_value=4),
)
def test_random_slicers_against_brute_force(wh, frames, customer_states, seller_states, n_categories):
    orders, lines, reviews = frames
    categories = _top_categories(lines, 8)[:n_categories] or None
    f = Filters(period=PERIOD, categories=categories, customer_states=customer_states, seller_states=seller_states)
    o, l = _slice(lines, orders, categories, customer_states, seller_states)
    ld = l[l.order_status == "delivered"]
    od = o[o.order_status == "delivered"]
    got = kpi_table(wh, ["total_revenue", "total_orders", "active_customers", "average_delivery_days",
                         "seller_cancellation_rate"], [], f).first()
    assert (got.total_revenue or 0) == pytest.approx(round(ld.price.sum(), 2))
    assert got.total_orders == ld.order_id.nunique()
    assert got.active_customers == ld.customer_unique_id.nunique()
    days = od.delivery_days.dropna()
    assert got.average_delivery_days == (pytest.approx(days.mean()) if len(days) else None)
    b = l[["order_id", "order_status"]].drop_duplicates()
    cancelled = b.order_status.isin(["canceled", "unavailable"]).sum()
    assert got.seller_cancellation_rate == (pytest.approx(cancelled / len(b)) if len(b) else None)


def test_daily_rows_shift_to_the_same_day_a_month_earlier(wh, frames):
    import datetime as dt

    _, lines, _ = frames
    f = Filters(period=Period.of("2018-03-01", "2018-03-31"))
    got = {r.date: r.revenue_previous_month for r in kpi_table(wh, ["revenue_previous_month"], ["date"], f).collect()}
    daily = lines[lines.order_status == "delivered"].groupby("purchase_date").price.sum()
    assert len(got) == 31
    for day, value in got.items():
        # 29, 30 and 31 March have no such day in February and all read 28 February.
        expected = daily.get(dt.date(2018, 2, min(day.day, 28)), 0.0)
        assert (value or 0.0) == pytest.approx(expected)
