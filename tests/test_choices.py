"""Cards per slicer choice against the cards with that slicer set, and words of made-up reviews."""

import unicodedata
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from marketlens.operators.warehouse import warehouse_from_exports
from marketlens.params import DEFAULT_PERIOD, Filters, Period
from marketlens.plans import choices, reports
from marketlens.plans.measures import kpi_table
from marketlens.sources.raw import raw_from_folder
from tests import builders as b

CARDS = [
    "total_revenue", "total_orders", "average_order_value", "active_customers", "on_time_delivery_rate", "revenue_mom_change",
    "average_review_score", "seller_cancellation_rate",
]


def near(found, expected):
    return (found is None) == (expected is None) and (found is None or abs(found - expected) <= 1e-9 * max(1, abs(expected)))


def test_every_choice_equals_the_cards_with_that_slicer(spark, odd):
    wh = warehouse_from_exports(spark, odd)
    rows = choices.cards_by_slicer_choice(wh).collect()
    members = {name: {r[0] for r in getattr(wh, table).select(column).distinct().collect()} - {None} for name, (table, column) in choices.SLICERS.items()}
    assert Counter(r.slicer for r in rows) == {name: len(found) for name, found in members.items()}
    slicers = {"category": "categories", "customer_state": "customer_states", "seller_state": "seller_states"}
    for name in slicers:
        some = sorted((r for r in rows if r.slicer == name), key=lambda r: (r.total_revenue is not None, r.member))
        for row in {some[0], some[-1]}:
            filters = Filters(period=DEFAULT_PERIOD, **{slicers[name]: (row.member,)})
            expected = b.one(kpi_table(wh, CARDS, [], filters))
            assert all(near(row[c], expected[c]) for c in CARDS), (row, expected)
    for name in ("category", "seller_state"):
        assert len({(r.on_time_delivery_rate, r.average_review_score) for r in rows if r.slicer == name}) == 1


def test_choices_without_sales_and_split_orders(spark):
    wh = b.warehouse(
        spark,
        orders=[b.order("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-12 10:00:00"), b.order("o2", "c2", "canceled", "2017-03-11 10:00:00"),
                b.order("o3", "c3", "delivered", "2017-02-11 10:00:00", "2017-02-12 10:00:00")],
        customers=[b.customer("c1", "u1", "SP"), b.customer("c2", "u2", "RJ"), b.customer("c3", "u1", "SP")],
        items=[b.item("o1", 1, "p1", "s1", 10), b.item("o1", 2, "p2", "s2", 30), b.item("o2", 1, "p1", "s1", 5), b.item("o3", 1, "p1", "s1", 20)],
        products=[b.product("p1", "toys"), b.product("p2", "books"), b.product("p3", "music")],
        sellers=[b.seller("s1", "SP"), b.seller("s2", "MG")],
        reviews=[b.review("r1", "o1", 4)],
    )
    found = {(r.slicer, r.member): tuple(r)[2:] for r in choices.cards_by_slicer_choice(wh, Period.of("2017-03-01", "2017-03-31")).collect()}
    assert found == {
        ("category", "toys"): (10.0, 1, 10.0, 1, 1.0, -0.5, 4.0, 0.5),
        ("category", "books"): (30.0, 1, 30.0, 1, 1.0, None, 4.0, 0.0),
        ("category", "music"): (None, 0, None, 0, 1.0, None, 4.0, None),
        ("customer_state", "SP"): (40.0, 1, 40.0, 1, 1.0, 1.0, 4.0, 0.0),
        ("customer_state", "RJ"): (None, 0, None, 0, None, None, None, 1.0),
        ("seller_state", "SP"): (10.0, 1, 10.0, 1, 1.0, -0.5, 4.0, 0.5),
        ("seller_state", "MG"): (30.0, 1, 30.0, 1, 1.0, None, 4.0, 0.0),
    }


def words_of(text):
    """Longest runs of letters and combining marks, in lower case."""
    return set("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in (text or "").lower()).split())


def test_words_against_plain_counting(spark, odd):
    wh, raw = warehouse_from_exports(spark, odd), raw_from_folder(spark, odd).order_reviews
    found = {}
    for row in choices.seller_review_words(wh, raw).collect():
        found.setdefault(row.seller_id, {})[row.word_rank] = (row.word, row.comments)
    lines = wh.report_lines.where(F.col("purchase_date").between(*map(str, (DEFAULT_PERIOD.start, DEFAULT_PERIOD.end)))).select("order_id", "seller_id").distinct()
    sellers = {}
    for order, seller in lines.collect():
        sellers.setdefault(order, set()).add(seller)
    comments = [(sellers[r.order_id], words_of(r.review_comment_message)) for r in raw.collect() if r.order_id in sellers and 1 <= (r.review_score or 0) <= 5]
    comments = [(some, words) for some, words in comments if words]
    everywhere = Counter(word for _, words in comments for word in words)
    enough = {r.seller_id for r in reports.seller_quality(wh, Filters(period=DEFAULT_PERIOD)).where("review_count >= 20").collect()}
    expected = {}
    for seller in enough:
        own = [words for some, words in comments if seller in some]
        counts = Counter(word for words in own for word in words)
        best = sorted(counts, key=lambda w: (Fraction(everywhere[w], len(comments)) - Fraction(counts[w], len(own)), w))[:10]
        if best:
            expected[seller] = {i + 1: (word, counts[word]) for i, word in enumerate(best)}
    assert found == expected and found


def test_new_customers_of_a_repeating_month(spark):
    # u1 first buys in June 2017, between the two Marches of the period; u2 before the first.
    wh = b.warehouse(
        spark,
        orders=[b.order(f"o{i}", f"c{i}", "delivered", f"{day} 10:00:00", f"{day} 20:00:00") for i, day in enumerate(["2017-06-05", "2018-03-05", "2017-01-05", "2018-03-06"])],
        customers=[b.customer("c0", "u1"), b.customer("c1", "u1"), b.customer("c2", "u2"), b.customer("c3", "u2")],
        items=[b.item(f"o{i}", 1) for i in range(4)],
        products=[b.product("p1")],
        sellers=[b.seller("s1")],
    )
    rows = kpi_table(wh, ["new_customers", "active_customers"], ["month_number"], Filters(period=DEFAULT_PERIOD)).collect()
    assert {r.month_number: (r.new_customers, r.active_customers) for r in rows} == {1: (1, 1), 3: (1, 2), 6: (1, 1)}
