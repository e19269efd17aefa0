"""Refresh and publish jobs: stored layers, repeatability, loading and failure modes."""

import uuid

import pytest
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.operators.warehouse import warehouse_from_exports
from marketlens.params import DEFAULT_PERIOD, Filters
from marketlens.plans import business, pipeline, reports
from marketlens.sources.raw import RawSchemaError, load_raw_exports, raw_from_folder
from marketlens.sources.schemas import RAW_SCHEMAS
from tests.conftest import rows_of


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex}")


def test_refresh_is_repeatable_and_matches_the_lazy_plan(spark, sf001, tmp_path):
    root = _fresh(tmp_path, "root")
    first = pipeline.refresh(spark, sf001, root)
    figures = {r.check_name: r.value for r in first.control_figures.collect()}
    lazy = warehouse_from_exports(spark, sf001)
    counts = {r.table_name: r.row_count for r in quality.warehouse_row_counts(lazy).collect()}
    assert {k: int(v) for k, v in figures.items() if k in counts} == counts
    revenue = quality.revenue_reconciliation(lazy).first()[0]
    assert float(figures["total_revenue_delivered_orders"]) == revenue

    second = pipeline.refresh(spark, sf001, root)
    assert sorted(rows_of(second.control_figures)) == sorted(rows_of(first.control_figures))
    stored = pipeline.stored_warehouse(spark, root)
    assert sorted(rows_of(stored.fact_order_items)) == sorted(rows_of(lazy.fact_order_items))
    assert sorted(rows_of(stored.dim_customer)) == sorted(rows_of(lazy.dim_customer))


PERIOD_QUERIES = (
    "headline_period",
    "category_mix",
    "category_mom_material",
    "category_mom_total",
    "repeat_rate_period",
    "new_vs_returning",
    "new_vs_returning_monthly",
    "revenue_by_customer_state",
    "seller_concentration",
    "top_sellers",
    "worst_sellers",
    "cancellation_rates",
    "delivery_headline",
    "review_gap",
    "late_rate_by_state",
    "monthly_delivery_trend",
)


def test_period_queries_read_the_months_they_need(spark, sf001, tmp_path):
    root = _fresh(tmp_path, "root")
    pipeline.refresh(spark, sf001, root)
    stored, lazy = pipeline.stored_warehouse(spark, root), warehouse_from_exports(spark, sf001)
    for name in PERIOD_QUERIES:
        query = getattr(business, name)
        assert sorted(rows_of(query(stored)), key=repr) == sorted(rows_of(query(lazy)), key=repr), name
    for name in set(PERIOD_QUERIES) - {"worst_sellers"}:
        plan = getattr(business, name)(stored)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(year_month" in plan, name
        assert "fact_order" not in plan, name


def test_publish_writes_every_dataset(spark, sf001, tmp_path):
    root = _fresh(tmp_path, "root")
    with pytest.raises(FileNotFoundError):
        pipeline.publish_report(spark, root)
    pipeline.refresh(spark, sf001, root)
    written = {r.dataset: r.row_count for r in pipeline.publish_report(spark, root).collect()}
    assert set(written) == set(reports.REPORT_DATASETS)
    wh = warehouse_from_exports(spark, sf001)
    assert written["executive_monthly"] == reports.executive_monthly(wh).count()
    stored = pipeline.LayerStore(spark, root).read("reports", "executive_monthly")
    months = [r.year_month for r in stored.collect()]
    assert months == sorted(months)


def test_csv_exports_load_like_parquet(spark, sf001, tmp_path):
    folder = _fresh(tmp_path, "csv")
    raw = raw_from_folder(spark, sf001)
    for name, df in raw.as_dict().items():
        # Reverse the column order: loading must bind columns by header name.
        df.select(list(reversed(df.columns))).coalesce(1).write.option("header", True).option(
            "escape", '"'
        ).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv")
    loaded = load_raw_exports(spark, folder, fmt="csv")
    for name, df in raw.as_dict().items():
        got = getattr(loaded, name)
        assert got.columns == df.columns
        assert sorted(rows_of(got), key=repr) == sorted(rows_of(df), key=repr), name
    messages = loaded.order_reviews.where(F.col("review_comment_message").contains("\n")).count()
    assert messages == raw.order_reviews.where(F.col("review_comment_message").contains("\n")).count()


def test_missing_export_and_bad_types_fail(spark, sf001, tmp_path):
    folder = _fresh(tmp_path, "partial")
    raw = raw_from_folder(spark, sf001)
    for name, df in raw.as_dict().items():
        if name != "sellers":
            df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(RawSchemaError, match="sellers"):
        load_raw_exports(spark, folder)
    raw.sellers.write.parquet(f"{folder}/sellers.parquet")
    load_raw_exports(spark, folder)

    bad = _fresh(tmp_path, "bad")
    for name, df in raw.as_dict().items():
        if name == "order_items":
            df = df.withColumn("price", F.col("price").cast("string"))
        df.write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(RawSchemaError, match="price"):
        load_raw_exports(spark, bad)


@pytest.mark.parametrize("price", ["not-a-price", "12.345", "12345678901234567.00"])
def test_csv_value_that_does_not_fit_fails(spark, tmp_path, price):
    folder = _fresh(tmp_path, "csvbad")
    for name, schema in RAW_SCHEMAS.items():
        header = ",".join(f.name for f in schema.fields)
        row = ""
        if name == "order_items":
            # A made-up line whose price is no amount of money.
            row = f"o1,1,p1,s1,2017-01-01 00:00:00,{price},1.00\n"
        path = tmp_path / f"{folder.rsplit('/', 1)[1]}" / f"{name}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text(header + "\n" + row)
    with pytest.raises(Exception):
        load_raw_exports(spark, folder, fmt="csv").order_items.collect()


def test_primary_key_violation_fails(spark, sf001):
    from dataclasses import replace

    wh = warehouse_from_exports(spark, sf001)
    broken = replace(wh, dim_product=wh.dim_product.unionByName(wh.dim_product.limit(2)))
    with pytest.raises(quality.PrimaryKeyViolation, match="dim_product"):
        quality.assert_primary_keys(broken)
    checks = {r.table_name: (r.null_keys, r.duplicate_keys) for r in quality.primary_key_check(wh).collect()}
    assert all(v == (0, 0) for v in checks.values()) and len(checks) == 5


def test_only_the_newest_load_is_compared(spark):
    kept = spark.sql(
        """select * from values (timestamp'2018-01-01', 'a', 9.00bd), (timestamp'2018-02-01', 'a', 1.00bd),
        (timestamp'2018-02-01', 'a', 2.00bd), (timestamp'2018-02-01', 'b', null) as t(loaded_at, check_name, value)"""
    )
    found = {r.check_name: r.value for r in quality.latest_control_figures(kept).collect()}
    assert found["b"] is None and float(found["a"]) == 2.0 and len(found) == 2
    assert quality.latest_control_figures(kept.where("false")).count() == 0


def test_revenue_control_figure_is_exact(spark):
    from types import SimpleNamespace

    # A total that a double can't hold to the cent.
    orders = spark.sql("select 'o1' as order_id, 'delivered' as order_status")
    items = spark.sql("select 'o1' as order_id, cast(9007199254740993.01 as decimal(18,2)) as price")
    found = quality.delivered_revenue(SimpleNamespace(fact_orders=orders, fact_order_items=items)).first().value
    assert str(found) == "9007199254740993.01"


def test_run_comparison_matches_names_exactly(spark):
    schema = "check_name string, value decimal(38,2)"
    from decimal import Decimal

    prev = spark.createDataFrame([("a", Decimal(1)), ("b", Decimal(5))], schema)
    cur = spark.createDataFrame([("a", Decimal(3)), ("c", Decimal(7))], schema)
    rows = {r.metric: (r.previous, r.current, r.delta) for r in quality.run_comparison(prev, cur).collect()}
    assert {k: tuple(None if x is None else int(x) for x in v) for k, v in rows.items()} == {
        "a": (1, 3, 2),
        "b": (5, None, None),
        "c": (None, 7, None),
    }


def test_business_queries_agree_with_measures(spark, sf01):
    wh = warehouse_from_exports(spark, sf01)
    rows = quality.kpi_reconciliation(wh).collect()
    assert len(rows) == 8
    assert all(r.matches for r in rows), [r for r in rows if not r.matches]


def test_publish_as_csv(spark, sf001, tmp_path):
    root = _fresh(tmp_path, "root")
    pipeline.refresh(spark, sf001, root)
    counts = {r.dataset: r.row_count for r in pipeline.publish_report(spark, root, fmt="csv").collect()}
    written = pipeline.LayerStore(spark, root).read("reports", "delivery_by_state", fmt="csv")
    assert written.columns == ["customer_state", "late_delivery_rate"]
    assert written.count() == counts["delivery_by_state"] > 0


def test_a_failed_refresh_publishes_nothing(spark, sf001, tmp_path):
    from dataclasses import replace

    root = _fresh(tmp_path, "root")
    first = pipeline.refresh(spark, sf001, root)
    before = pipeline.stored_warehouse(spark, root).dim_product.count()
    first_figures = sorted(rows_of(first.control_figures))
    first_lines = sorted(rows_of(pipeline.stored_warehouse(spark, root).report_lines), key=repr)

    store = pipeline.LayerStore(spark, root, run_id="failing")
    raw, _ = pipeline.load_raw(store, sf001)
    staged, _ = pipeline.build_staging(store, raw)
    # A product repeated on purpose, so the key check fails after the tables are written.
    broken = replace(staged, stg_products=staged.stg_products.unionByName(staged.stg_products.limit(1)))
    with pytest.raises(quality.PrimaryKeyViolation):
        pipeline.build_warehouse_layer(store, broken)
    assert ("warehouse", "dim_product") in store.written

    readers = pipeline.LayerStore(spark, root)
    assert readers.read("warehouse", "dim_product").count() == before
    commits = spark.read.json(f"{root}/_commits").select("attempt_id").distinct().collect()
    assert store.attempt_id not in {r.attempt_id for r in commits}

    # Running again after the stop publishes the same tables and figures as the first run.
    again = pipeline.refresh(spark, sf001, root)
    assert sorted(rows_of(again.control_figures)) == first_figures
    assert sorted(rows_of(pipeline.stored_warehouse(spark, root).report_lines), key=repr) == first_lines


def test_monthly_run_publishes_all_or_nothing(spark, sf001, tmp_path, monkeypatch):
    root = _fresh(tmp_path, "root")
    rows = {(r.layer, r.table_name): (r.row_count, r.copies) for r in pipeline.monthly_run(spark, sf001, root).collect()}
    assert len(rows) == 44 and {copies for _, copies in rows.values()} == {1}
    lazy = warehouse_from_exports(spark, sf001)
    assert rows["warehouse", "fact_order_items"][0] == lazy.fact_order_items.count()
    assert rows["report", "delivery_by_state"][0] == reports.delivery_by_state(lazy, Filters(period=DEFAULT_PERIOD)).count()
    store = pipeline.LayerStore(spark, root)
    first = store.read("warehouse", "run_comparison").collect()
    assert all(r.previous is None and r.delta is None for r in first) and len(first) == 11

    # The last dataset of a later run fails: the run leaves nothing, and the first one stays.
    def fails(*_):
        raise RuntimeError("no report")

    before = sorted(store.stored_copies())
    monkeypatch.setitem(reports.REPORT_DATASETS, "delivery_cards", fails)
    with pytest.raises(RuntimeError, match="no report"):
        pipeline.monthly_run(spark, sf001, root)
    monkeypatch.undo()
    assert sorted(pipeline.LayerStore(spark, root).stored_copies()) == before
    assert pipeline.LayerStore(spark, root).read("reports", "delivery_cards").count() == 1


def test_copies_on_storage_are_told_apart(spark, tmp_path):
    root = _fresh(tmp_path, "root")
    rows = spark.range(3)

    def run(**options):
        store = pipeline.LayerStore(spark, root, **options)
        store.write("raw", "sellers", rows)
        return store

    first, second = run(), run()
    first.commit()
    second.commit()
    killed, writing = run(lease_seconds=-1), run()
    failed = run()
    failed.discard()
    states = {attempt: state for _, _, attempt, state in pipeline.LayerStore(spark, root).stored_copies()}
    assert states == {first.attempt_id: "replaced", second.attempt_id: "current", killed.attempt_id: "abandoned", writing.attempt_id: "under way"}
    assert pipeline.LayerStore(spark, root).read("raw", "sellers").count() == 3
    writing.commit()
    assert pipeline.LayerStore(spark, root).read("raw", "sellers").inputFiles()[0].count(writing.attempt_id) == 1
