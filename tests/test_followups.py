"""Cohorts, delivery promises and score drivers, on small orders with results worked out by hand."""

import pytest
from tests.builders import customer, item, order, product, review, seller, translation, warehouse

from marketlens.params import Filters
from marketlens.plans import analyses


def rows(frame):
    return [tuple(row) for row in frame.collect()]


def test_cohorts_follow_buyers_to_the_last_complete_month(spark):
    wh = warehouse(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-01-05 10:00:00", "2017-01-09 10:00:00"),
            order("o2", "c2", "delivered", "2017-03-05 10:00:00", "2017-03-09 10:00:00"),
            order("o3", "c3", "delivered", "2017-01-20 10:00:00", "2017-01-25 10:00:00"),
            order("o4", "c4", "canceled", "2017-02-20 10:00:00"),
            order("o5", "c5", "delivered", "2017-04-10 10:00:00", "2017-04-12 10:00:00"),
        ],
        customers=[customer("c1", "ann"), customer("c2", "ann"), customer("c3", "bob"), customer("c4", "bob"), customer("c5", "cyd")],
        items=[item("o1", 1), item("o1", 2), item("o2", 1), item("o3", 1), item("o4", 1), item("o5", 1)],
        products=[product("p1")],
        sellers=[seller("s1")],
    )
    assert rows(analyses.retention_cohorts(wh)) == [
        ("2017-01", 0, 2, 2, 0, 0.0),
        ("2017-01", 1, 2, 0, 0, 0.0),
        ("2017-01", 2, 2, 1, 1, 0.5),
    ]


def test_promises_per_route(spark):
    took = [2, 3, 3, 9]
    wh = warehouse(
        spark,
        orders=[order(f"o{i}", f"c{i}", "delivered", "2017-03-01 08:00:00", f"2017-03-{1 + days:02} 08:00:00", "2017-03-06 00:00:00") for i, days in enumerate(took)]
        + [order("open", "c0", "delivered", "2017-03-01 08:00:00")],
        customers=[customer(f"c{i}", f"person{i}", "RJ") for i in range(4)],
        items=[item(f"o{i}", n) for i in range(4) for n in (1, 2)] + [item("o0", 3, seller="unknown"), item("open", 1)],
        products=[product("p1")],
        sellers=[seller("s1", "SP")],
    )
    unknown, known = rows(analyses.delivery_estimate_review(wh, target=75))
    assert unknown == (None, "RJ", 1, 5.0, 2.0, 1.0, 2)
    assert known == ("SP", "RJ", 4, 5.0, 4.25, 0.75, 3)
    assert rows(analyses.delivery_estimate_review(wh, target=76))[1][-1] == 9
    with pytest.raises(ValueError):
        analyses.delivery_estimate_review(wh, target=0)


def test_score_effects_add_up(spark):
    # Category a: s1 scores 5 on time and 1 late, s2 scores 3 on time. An unknown product: s2 scores 3.
    placed = [("o1", "p1", "s1", False, 5), ("o2", "p1", "s1", True, 1), ("o3", "p1", "s2", False, 3), ("o4", "gone", "s2", False, 3)]
    wh = warehouse(
        spark,
        orders=[order(o, "c1", "delivered", "2017-03-01 08:00:00", "2017-03-20 08:00:00", "2017-03-10 00:00:00" if late else "2017-03-30 00:00:00") for o, _, _, late, _ in placed],
        customers=[customer("c1", "ann")],
        items=[item(o, n, product=p, seller=s) for o, p, s, _, _ in placed for n in (1, 2)],
        products=[product("p1", "a")],
        translations=[translation("a", "a")],
        sellers=[seller("s1"), seller("s2")],
        reviews=[review(f"r{o}", o, score) for o, _, _, _, score in placed],
    )
    assert rows(analyses.seller_score_drivers(wh, Filters(), min_reviews=2)) == [
        ("s1", 2, 3.0, 0.0, -0.5, 0.5),
        ("s2", 2, 3.0, 0.0, 0.5, -0.5),
    ]
    assert rows(analyses.seller_score_drivers(wh, Filters(), min_reviews=3)) == []
