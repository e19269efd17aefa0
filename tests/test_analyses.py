"""Queries without reference SQL, checked against brute-force pandas versions."""

import pandas as pd
import pytest

from marketlens.operators.warehouse import warehouse_from_exports
from marketlens.params import DEFAULT_PERIOD, Filters
from marketlens.plans import analyses, reports
from marketlens.plans.measures import Settings


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data(request, spark):
    wh = warehouse_from_exports(spark, request.getfixturevalue(request.param))
    orders = wh.report_orders.toPandas()
    lines = wh.report_lines.toPandas()
    reviews = wh.fact_reviews.toPandas()
    lines["price"] = lines["price"].astype(float)
    in_period = (lines.purchase_date >= DEFAULT_PERIOD.start) & (lines.purchase_date <= DEFAULT_PERIOD.end)
    return wh, orders, lines[in_period], reviews


def test_repeat_rate_by_price_band(data):
    wh, _, lines, _ = data
    ld = lines[lines.order_status == "delivered"]
    orders = ld.groupby("order_id").agg(value=("price", "sum"), person=("customer_unique_id", "first"))
    edges = list(analyses.DEFAULT_PRICE_BANDS)
    labels = [f"{lo}-{hi}" for lo, hi in zip(edges, edges[1:])] + [f"{edges[-1]}+"]
    orders["band"] = pd.cut(orders.value, edges + [float("inf")], right=False, labels=labels).astype(str)
    per = orders.groupby(["band", "person"]).size().rename("n").reset_index()
    expected = per.groupby("band").agg(active=("n", "size"), repeat=("n", lambda n: int((n > 1).sum())))
    got = analyses.repeat_rate_by_price_band(wh).toPandas().set_index("price_band")
    assert set(got.index) == set(expected.index)
    for band, row in expected.iterrows():
        assert got.loc[band, "active_customers"] == row["active"]
        assert got.loc[band, "repeat_customers"] == row["repeat"]
        assert got.loc[band, "orders"] == int((orders.band == band).sum())


def test_review_gap_matched(data):
    wh, _, lines, reviews = data
    ld = lines[lines.order_status == "delivered"]
    strata = ld[["order_id", "is_late", "seller_id", "category", "customer_state"]].drop_duplicates()
    rows = strata.merge(reviews[["order_id", "review_score"]], on="order_id")
    keys = ["seller_id", "category", "customer_state"]
    g = rows.assign(k=rows[keys].astype(str).agg("|".join, axis=1)).groupby("k")
    m0 = g.apply(lambda x: x[x.is_late == 0].review_score.mean(), include_groups=False)
    m1 = g.apply(lambda x: x[x.is_late == 1].review_score.mean(), include_groups=False)
    w = g.size()
    both = m0.notna() & m1.notna()
    expected = ((m0 - m1)[both] * w[both]).sum() / w[both].sum()
    got = analyses.review_gap_matched(wh).first()
    assert got.strata == len(w) and got.matched_strata == int(both.sum())
    assert got.matched_reviews == int(w[both].sum())
    assert abs(got.weighted_gap - expected) < 1e-9


def test_seller_worst_rows_and_total(data):
    wh, _, lines, reviews = data
    min_reviews = 20
    b = lines[["seller_id", "order_id", "order_status", "is_late"]].drop_duplicates()
    br = b.merge(reviews, on="order_id")
    counts = br.groupby("seller_id").review_id.nunique()
    qualifying = set(counts[counts >= min_reviews].index)
    got = reports.seller_worst(wh, Filters(), Settings(min_reviews=min_reviews)).toPandas()
    body = got[~got.is_total]
    assert set(body.seller_id) == qualifying
    scores = list(body.avg_seller_review_score)
    assert scores == sorted(scores)
    total = got[got.is_total].iloc[0]
    mine = lines[lines.seller_id.isin(qualifying)]
    revenue = mine[mine.order_status == "delivered"].price.sum()
    assert abs(total.total_revenue - revenue) < 1e-6
    ids = b[b.seller_id.isin(qualifying)][["order_id"]].drop_duplicates().merge(reviews, on="order_id")
    assert total.seller_review_count == ids.review_id.nunique()
    assert abs(total.avg_seller_review_score - ids.review_score.mean()) < 1e-9
