"""Plan checks: every job stays inside the JVM (no Python UDF), never forms a
Cartesian product, and gives the same answer whatever the shuffle partition count."""

import inspect

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.warehouse import warehouse_from_exports
from marketlens.plans.measures import kpi_table
from marketlens.plans.slicing import Slicer
from tests.conftest import rows_of

# Jobs that store layers run actions when called; their plans are checked through
# the refresh tests instead.
_WRITING = {
    "load_raw_exports",
    "build_staging",
    "build_warehouse",
    "warehouse_refresh",
    "publish_report_datasets",
    "median_order_value",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "output_root" and name not in _WRITING
)
FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", ["executive_category_matrix", "seller_quality", "customer_monthly", "kpi_table"])
def test_answers_do_not_depend_on_partition_count(spark, sf001, name):
    before = sorted(rows_of(getattr(jobs, name)(spark, sf001)), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        after = sorted(rows_of(getattr(jobs, name)(spark, sf001)), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_a_query_joins_only_the_tables_that_it_reads(spark, sf001):
    wh = warehouse_from_exports(spark, sf001)
    per_seller = _plan(Slicer(wh).delivered_lines().groupBy("seller_id").agg(F.sum("price")))
    assert "product_category_name" not in per_seller and "seller_state" not in per_seller and per_seller.count("Join") == 2
    assert "product_category_name" in _plan(Slicer(wh).delivered_lines(["category"]).groupBy("category").count())


def test_revenue_is_summed_up_without_telling_buyers_apart(spark, sf001):
    wh = warehouse_from_exports(spark, sf001)
    groups = [line for line in _plan(kpi_table(wh, ["total_revenue"], ["seller_id"])).splitlines() if "Aggregate [" in line]
    assert groups and not any("customer_unique_id" in line.split("]")[0] for line in groups)
