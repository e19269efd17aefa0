"""Reports over the stored reporting rows: same figures as over the planned facts, and orders
and reviews counted without moving rows between tasks by order id."""

import pytest

from marketlens.operators.staging import stage
from marketlens.operators.warehouse import build_warehouse
from marketlens.params import Filters
from marketlens.plans import pipeline, reports
from marketlens.plans.measures import Settings, kpi_table
from marketlens.plans.slicing import slice_category
from tests import builders as b
from tests.conftest import assert_same_rows, rows_of

MEASURES = ["total_revenue", "total_orders", "active_customers", "repeat_customers", "seller_review_count", "avg_seller_review_score",
            "seller_cancellation_rate", "reviewed_orders", "average_review_score"]


@pytest.fixture(scope="module")
def warehouses(spark, tmp_path_factory):
    """The same small marketplace planned from the staged tables, and stored."""
    staged = stage(b.raw_tables(
        spark,
        orders=[b.order(f"o{n}", f"c{n}", "canceled" if n == 4 else "delivered", f"2017-0{n}-05 10:00:00", f"2017-0{n}-15 10:00:00") for n in range(1, 7)],
        customers=[b.customer(f"c{n}", f"person{n % 3}", "RJ" if n % 3 == 1 else "SP") for n in range(1, 7)],
        # o1 has two categories and two sellers, o2 the same line twice, o5 an unknown product, o6 no line.
        items=[b.item("o1", 1), b.item("o1", 2, "p2", "s2"), b.item("o1", 3, "p2", "s1"), b.item("o2", 1), b.item("o2", 1),
               b.item("o3", 1, "p2", "s2"), b.item("o4", 1), b.item("o5", 1, "unknown", "s2")],
        products=[b.product("p1"), b.product("p2", "brinquedos")],
        sellers=[b.seller("s1"), b.seller("s2", "RJ")],
        # r1 is on three orders, r2 twice on one, o3 has two reviews, o5 has none.
        reviews=[b.review("r1", "o1", 5), b.review("r1", "o2", 3), b.review("r1", "o6", 2), b.review("r2", "o2", 4), b.review("r2", "o2", 4),
                 b.review("r3", "o3", 1), b.review("r4", "o3", 2), b.review("r5", "o4", 1)],
    ))
    store = pipeline.LayerStore(spark, str(tmp_path_factory.mktemp("stored")))
    return build_warehouse(spark, staged), pipeline.build_warehouse_layer(store, staged)[0]


@pytest.mark.parametrize("by, slicers", [
    ([], {}),
    ([], {"categories": ("brinquedos",)}),
    (["category"], {}),
    (["category"], {"seller_states": ("RJ",)}),
    (["seller_id", "seller_state"], {"seller_states": ("RJ",)}),
    (["seller_state"], {}),
    (["year_month", "customer_state"], {}),
])
def test_stored_rows_give_the_figures_of_the_facts(warehouses, by, slicers):
    planned, stored = (rows_of(kpi_table(wh, MEASURES, by, Filters(**slicers), Settings(min_reviews=1))) for wh in warehouses)
    assert_same_rows(stored, planned)
    assert planned


def test_a_sliced_warehouse_still_counts_each_order_once(warehouses):
    planned, stored = (rows_of(kpi_table(slice_category(wh, ["brinquedos"]), MEASURES, [], Filters())) for wh in warehouses)
    assert stored == planned
    assert stored[0][1] == 2


def test_views_keep_orders_without_lines_and_repeated_lines(warehouses):
    for planned, stored in zip(*(wh.views().values() for wh in warehouses)):
        assert_same_rows(rows_of(stored.select(*planned.columns)), rows_of(planned))


@pytest.mark.parametrize("dataset", ["category_detail", "category_cards", "executive_monthly", "delivery_cards", "delivery_review_cards", "seller_cards", "seller_quality"])
def test_stored_reports_move_no_rows_by_order(warehouses, dataset):
    plan = reports.REPORT_DATASETS[dataset](warehouses[1], Filters(), Settings())._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert exchanges
    assert not [line for line in exchanges if "order_id" in line]


def test_a_refresh_shuffles_no_rows_by_month(warehouses, spark, tmp_path):
    written = pipeline.LayerStore(spark, str(tmp_path)).write(
        "warehouse", "spread", spark.range(0, 100, 1, 4).selectExpr("id", "id % 2 AS year_month"), partition_by=["year_month"]
    )
    # One file per task and month: each task wrote the rows it had.
    assert len(written.inputFiles()) == 8
