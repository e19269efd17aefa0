"""The refresh and publish jobs: raw exports -> raw, staging and warehouse layers ->
checks -> report datasets.

Each layer is written to versioned storage (``sources.layers``) and read back before
the next layer is planned, so every stage starts from stored files: lineage stays
short, a lost executor only recomputes work since the last stored layer, and a run
that stops part-way publishes nothing. A refresh commits all its tables at once after
the primary-key check passes; ``publish_report`` refuses to run without a committed
warehouse.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.operators.staging import StagedTables, stage
from marketlens.operators.warehouse import (
    WAREHOUSE_TABLES,
    Warehouse,
    build_warehouse,
    orders_with_buyers,
    report_orders,
    report_rows,
    views_of,
)
from marketlens.params import DEFAULT_CALENDAR, DEFAULT_PERIOD, Filters, Period
from marketlens.plans.measures import Settings
from marketlens.plans.reports import MONTHLY_DATASETS, REPORT_DATASETS
from marketlens.sources.layers import UNDER_WAY, LayerStore
from marketlens.sources.raw import RawTables, load_raw_exports

STAGING_TABLES = tuple(StagedTables.__dataclass_fields__)
CONTROL_FIGURES = "control_figures"
RUN_COMPARISON = "run_comparison"
REPORT_ROWS = "report_rows"


def _listing_fingerprint(spark: SparkSession, folder: str, extra: str) -> str:
    """A run id from the exports' names, sizes and modification times and the parameters."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    files = fs.listFiles(path, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(entries) + [extra]).encode()).hexdigest()
    return digest[:16]


def _count_rows(tables: dict[str, DataFrame], label: str) -> DataFrame:
    return quality._counts(list(tables.items()), label)


def load_raw(store: LayerStore, exports: str, fmt: str = "auto") -> tuple[RawTables, DataFrame]:
    """Read the exports with declared schemas and store them unchanged as the raw layer."""
    raw = load_raw_exports(store.spark, exports, fmt)
    stored = store.write_all("raw", raw.as_dict())
    return RawTables(**stored), _count_rows(stored, "table_name")


def build_staging(store: LayerStore, raw: RawTables, normalise_status: bool = False) -> tuple[StagedTables, DataFrame]:
    """Stage the stored raw layer: nine tables, rejections stored before the clean orders."""
    staged = stage(raw, normalise_status).as_dict()
    stored = store.write_all("staging", staged)
    return StagedTables(**{name: stored[name] for name in staged}), _count_rows(stored, "table_name")


def build_warehouse_layer(
    store: LayerStore, staged: StagedTables, calendar: Period = DEFAULT_CALENDAR
) -> tuple[Warehouse, DataFrame]:
    """Model the stored staging layer; the line fact is cut from the stored line view,
    which has its rows. Fails with ``PrimaryKeyViolation`` before anything is committed."""
    planned = build_warehouse(store.spark, staged, calendar).tables()
    # The order fact and the customer dimension start from the same join: while it is kept,
    # Spark runs it once for both.
    buyers = orders_with_buyers(staged.stg_orders, staged.stg_customers).persist()
    try:
        first = store.write_all("warehouse", {n: df for n, df in planned.items() if n != "fact_order_items"})
    finally:
        buyers.unpersist()
    # Each step reads what the one before has stored: staging, the facts, the reporting rows.
    view = report_orders(first["fact_orders"], first["dim_customer"])
    rows = report_rows(staged.stg_order_items, view, first["dim_product"], first["dim_seller"], first["fact_reviews"])
    orders, lines = views_of(store.write("warehouse", REPORT_ROWS, rows, partition_by=["year_month"]))
    items = store.write("warehouse", "fact_order_items", lines.select(*planned["fact_order_items"].columns))
    wh = Warehouse(**first, fact_order_items=items, calendar=calendar, report_orders=orders, report_lines=lines)
    quality.assert_primary_keys(wh)
    return wh, quality.warehouse_row_counts(wh)


def control_figures(staged: StagedTables, wh: Warehouse) -> DataFrame:
    """Rejection counts, warehouse row counts and the delivered revenue total."""
    counts = quality.rejection_counts(staged).select(
        "check_name", F.col("row_count").cast("decimal(38,2)").alias("value")
    )
    rows = quality.warehouse_row_counts(wh).select(
        F.col("table_name").alias("check_name"), F.col("row_count").cast("decimal(38,2)").alias("value")
    )
    revenue = quality.delivered_price(wh.report_lines).select(F.lit("total_revenue_delivered_orders").alias("check_name"), "value")
    return counts.unionByName(rows).unionByName(revenue)


@dataclass
class RefreshResult:
    store: LayerStore
    raw: RawTables
    staged: StagedTables
    warehouse: Warehouse
    control_figures: DataFrame


def refresh(
    spark: SparkSession,
    exports: str,
    root: str,
    calendar: Period = DEFAULT_CALENDAR,
    fmt: str = "auto",
    normalise_status: bool = False,
) -> RefreshResult:
    """Full, repeatable rebuild of the raw, staging and warehouse layers under ``root``.

    The run id is a fingerprint of the exports and parameters, so re-running on the
    same input produces the same tables under the same run id; the tables become
    visible together when the commit record is written at the end.
    """
    store = _new_run(spark, exports, root, calendar, fmt, normalise_status)
    with _discarded_on_failure(store):
        result = _rebuild(store, exports, calendar, fmt, normalise_status)
        store.commit()
    return result


def _new_run(spark: SparkSession, exports: str, root: str, calendar: Period, fmt: str, normalise_status: bool) -> LayerStore:
    return LayerStore(spark, root, run_id=_listing_fingerprint(spark, exports, f"{calendar}|{fmt}|{normalise_status}"))


@contextmanager
def _discarded_on_failure(store: LayerStore) -> Iterator[None]:
    """Leave nothing behind when the run fails."""
    try:
        yield
    except BaseException:
        store.discard()
        raise


def _rebuild(store: LayerStore, exports: str, calendar: Period, fmt: str, normalise_status: bool) -> RefreshResult:
    """Write all layers and their control figures; nothing is visible before the commit."""
    raw, _ = load_raw(store, exports, fmt)
    staged, _ = build_staging(store, raw, normalise_status)
    wh, _ = build_warehouse_layer(store, staged, calendar)
    figures = store.write("warehouse", CONTROL_FIGURES, control_figures(staged, wh))
    return RefreshResult(store, raw, staged, wh, figures)


def stored_warehouse(spark: SparkSession, root: str, calendar: Period = DEFAULT_CALENDAR) -> Warehouse:
    """The warehouse of the newest committed refresh under ``root``."""
    store = LayerStore(spark, root)
    tables = {t: store.read("warehouse", t) for t in WAREHOUSE_TABLES}
    orders, lines = views_of(store.read("warehouse", REPORT_ROWS))
    return Warehouse(**tables, calendar=calendar, report_orders=orders, report_lines=lines, views_by_month=True)


def previous_control_figures(spark: SparkSession, root: str) -> DataFrame:
    """Control figures of the newest committed refresh under ``root``."""
    return LayerStore(spark, root).read("warehouse", CONTROL_FIGURES)


def publish_report(
    spark: SparkSession,
    root: str,
    filters: Filters = Filters(period=DEFAULT_PERIOD),
    settings: Settings = Settings(),
    calendar: Period = DEFAULT_CALENDAR,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the twenty report datasets of the committed warehouse, one folder each.

    Monthly datasets are written as one file ordered by month; the others are small
    aggregates written as they come. ``fmt`` is "parquet" or "csv" (with a header
    row, for spreadsheet and report tools). Returns (dataset, row_count) of what was
    written.
    """
    wh = stored_warehouse(spark, root, calendar)
    run_id = "report-" + hashlib.sha1(repr((filters, settings, calendar)).encode()).hexdigest()[:16]
    store = LayerStore(spark, root, run_id=run_id)
    with _discarded_on_failure(store):
        written = _write_datasets(store, wh, filters, settings, fmt)
        store.commit()
    return _count_rows(written, "dataset")


def _write_datasets(store: LayerStore, wh: Warehouse, filters: Filters, settings: Settings, fmt: str) -> dict[str, DataFrame]:
    datasets = {name: build(wh, filters, settings) for name, build in REPORT_DATASETS.items()}
    sorts = {name: {"sort_by": columns} for name, columns in MONTHLY_DATASETS.items()}
    return store.write_all("reports", datasets, per_table=sorts, fmt=fmt)


def monthly_run(
    spark: SparkSession,
    exports: str,
    root: str,
    previous: DataFrame | None = None,
    filters: Filters = Filters(period=DEFAULT_PERIOD),
    settings: Settings = Settings(),
    calendar: Period = DEFAULT_CALENDAR,
    fmt: str = "auto",
) -> DataFrame:
    """The whole monthly run: refresh, comparison with the load before, report, and an audit.

    ``previous`` has the control figures of the load before (``check_name``, ``value``); by
    default they are those of the last run under ``root``, if any. The report is built only
    once the refresh and its checks have succeeded, and one commit makes the new tables, the
    comparison and the report visible together. A run that fails removes what it has written,
    and everything of the last completed run stays readable.

    Returns one row per stored table: ``layer``, ``table_name``, ``row_count`` as read back, and
    ``copies``, the whole or partial copies found on storage apart from those that other runs
    are still writing. More than one copy means output of earlier or killed runs under the
    same root, which ``LayerStore.stored_copies`` lists.
    """
    store = _new_run(spark, exports, root, calendar, fmt, False)
    with _discarded_on_failure(store):
        if previous is None and store.holds("warehouse", CONTROL_FIGURES):
            previous = previous_control_figures(spark, root)
        result = _rebuild(store, exports, calendar, fmt, False)
        figures = result.control_figures
        store.write("warehouse", RUN_COMPARISON, quality.run_comparison(figures.limit(0) if previous is None else previous, figures))
        reports = _write_datasets(store, result.warehouse, filters, settings, "parquet")
        store.commit()
    layers = {"raw": result.raw.as_dict(), "staging": result.staged.as_dict(), "warehouse": result.warehouse.tables(), "reports": reports}
    found = Counter((layer, table) for layer, table, _, state in store.stored_copies() if state != UNDER_WAY)
    audits = [
        _count_rows({f"{layer}/{table}": store.read(layer, table) for table in tables}, "stored") for layer, tables in layers.items()
    ]
    copies = F.create_map(*(F.lit(value) for (layer, table), n in found.items() for value in (f"{layer}/{table}", n)))
    return reduce(DataFrame.unionByName, audits).select(
        F.regexp_replace(F.substring_index("stored", "/", 1), "reports", "report").alias("layer"),
        F.substring_index("stored", "/", -1).alias("table_name"), "row_count", F.element_at(copies, F.col("stored")).cast("long").alias("copies"),
    )
