"""Job entry points: one function per query, each taking a Spark session and the
folder holding the raw exports and returning the result DataFrame.

Read-only jobs plan the warehouse lazily from the exports with the default period,
calendar and thresholds. The jobs that store layers (``load_raw_exports`` through
``publish_report_datasets``) write under the shared folder named by the session's
``spark.checkpoint.dir``; on a local session without that setting a scratch folder is
created for it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality, staging
from marketlens.operators import warehouse as model
from marketlens.operators.warehouse import Warehouse, warehouse_from_exports
from marketlens.params import Filters
from marketlens.plans import analyses, business, choices, diagnostics, pipeline, reports
from marketlens.plans.measures import MEASURE_NAMES, kpi_table as _kpi_table
from marketlens.sources.layers import checkpoint_root
from marketlens.sources.raw import raw_from_folder

# The score under which a seller goes on the watchlist when the job runs unattended.
WATCHLIST_THRESHOLD = 3.5


def _wh(spark: SparkSession, exports: str) -> Warehouse:
    """The warehouse planned lazily from the exports (reused while they are unchanged)."""
    return warehouse_from_exports(spark, exports)


def _staged(spark: SparkSession, exports: str) -> staging.StagedTables:
    """The nine staging tables planned lazily from the exports."""
    return staging.stage(raw_from_folder(spark, exports))


def output_root(spark: SparkSession, exports: str) -> str:
    """Where the layer-writing jobs store their tables for these exports."""
    base = checkpoint_root(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder to store the layers")
        base = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(base)
    tag = hashlib.sha1(exports.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/marketlens-layers/{tag}"


# Staging


def orders_rejected(spark: SparkSession, exports: str) -> DataFrame:
    """Orders delivered strictly before they were purchased (full timestamps)."""
    return _staged(spark, exports).orders_rejected


def stg_orders(spark: SparkSession, exports: str) -> DataFrame:
    """Orders that were not rejected, times reduced to dates, lateness and delivery days."""
    return _staged(spark, exports).stg_orders


def stg_orders_normalised_status(spark: SparkSession, exports: str) -> DataFrame:
    """As ``stg_orders`` with the status trimmed and lower-cased ('Delivered ' -> 'delivered')."""
    return staging.stg_orders_normalised_status(raw_from_folder(spark, exports).order_headers)


def order_items_rejected(spark: SparkSession, exports: str) -> DataFrame:
    """Lines with a zero or negative price (repeated rows stay repeated)."""
    return _staged(spark, exports).order_items_rejected


def stg_order_items(spark: SparkSession, exports: str) -> DataFrame:
    """Lines with a positive price; no deduplication, every row is one unit sold."""
    return _staged(spark, exports).stg_order_items


def stg_customers(spark: SparkSession, exports: str) -> DataFrame:
    """Buyer records with the city trimmed and the state trimmed and upper-cased."""
    return _staged(spark, exports).stg_customers


def stg_products(spark: SparkSession, exports: str) -> DataFrame:
    """Products with a reporting category: English name, else source name, else 'Uncategorised'."""
    return _staged(spark, exports).stg_products


def stg_sellers(spark: SparkSession, exports: str) -> DataFrame:
    """Sellers with the city trimmed and the state trimmed and upper-cased."""
    return _staged(spark, exports).stg_sellers


def reviews_rejected(spark: SparkSession, exports: str) -> DataFrame:
    """Reviews whose score lies outside 1 to 5 (NULL scores are not rejected)."""
    return _staged(spark, exports).reviews_rejected


def stg_reviews(spark: SparkSession, exports: str) -> DataFrame:
    """Reviews scored 1 to 5 with the creation time reduced to a date; nothing deduplicated."""
    return _staged(spark, exports).stg_reviews


# Warehouse


def dim_date(spark: SparkSession, exports: str) -> DataFrame:
    """One row per day of the calendar; purchases outside it are reported in the log."""
    diagnostics.purchases_outside_calendar(_wh(spark, exports))
    return _wh(spark, exports).dim_date


def dim_customer(spark: SparkSession, exports: str) -> DataFrame:
    """One row per person with a staged order."""
    return _wh(spark, exports).dim_customer


def dim_product(spark: SparkSession, exports: str) -> DataFrame:
    """Product id, reporting category, weight and three sizes."""
    return _wh(spark, exports).dim_product


def dim_seller(spark: SparkSession, exports: str) -> DataFrame:
    """Seller id, cleaned city and state."""
    return _wh(spark, exports).dim_seller


def fact_orders(spark: SparkSession, exports: str) -> DataFrame:
    """Orders of every status with the person key and the integer purchase date key."""
    return _wh(spark, exports).fact_orders


def fact_order_items(spark: SparkSession, exports: str) -> DataFrame:
    """Lines of known orders with the person key of their order (repeated lines stay)."""
    return _wh(spark, exports).fact_order_items


def fact_reviews(spark: SparkSession, exports: str) -> DataFrame:
    """Staged reviews, no join: reviews of unknown or rejected orders survive."""
    return _wh(spark, exports).fact_reviews


# Quality and reconciliation


def rejection_counts(spark: SparkSession, exports: str) -> DataFrame:
    """Rows in each quarantine table; a table with no rows still gives a row."""
    return quality.rejection_counts(_staged(spark, exports))


def warehouse_row_counts(spark: SparkSession, exports: str) -> DataFrame:
    """Row counts of the seven warehouse tables (repeated rows count)."""
    return quality.warehouse_row_counts(_wh(spark, exports))


def revenue_reconciliation(spark: SparkSession, exports: str) -> DataFrame:
    """Full-history control total of delivered revenue (2 decimals, exact)."""
    return quality.revenue_reconciliation(_wh(spark, exports))


def customer_key_check(spark: SparkSession, exports: str) -> DataFrame:
    """Distinct per-order buyer keys against the persons of the customer dimension."""
    staged = _staged(spark, exports)
    return quality.customer_key_check(staged, model.build_warehouse(spark, staged))


def duplicate_order_lines(spark: SparkSession, exports: str) -> DataFrame:
    """Line keys (order_id, order_item_id) found on two or more staged rows."""
    return quality.duplicate_order_lines(_staged(spark, exports).stg_order_items)


def missing_category_count(spark: SparkSession, exports: str) -> DataFrame:
    """Raw products whose category name is NULL or blank."""
    return quality.missing_category_count(raw_from_folder(spark, exports).products)


def review_coverage_monitor(spark: SparkSession, exports: str) -> DataFrame:
    """All-time review coverage, flagged when the unrounded coverage is below a baseline."""
    return quality.review_coverage_monitor(_wh(spark, exports))


def primary_key_check(spark: SparkSession, exports: str) -> DataFrame:
    """NULL keys and repeated key values of the five declared primary keys."""
    return quality.primary_key_check(_wh(spark, exports))


def load_reconciliation(spark: SparkSession, exports: str) -> DataFrame:
    """Raw, staged and rejected row counts per table; the rest is unaccounted."""
    raw = raw_from_folder(spark, exports)
    return quality.load_reconciliation(raw, staging.stage(raw))


def kpi_reconciliation(spark: SparkSession, exports: str) -> DataFrame:
    """The business queries against the unrounded report measures on shared figures."""
    return quality.kpi_reconciliation(_wh(spark, exports))


# Business queries


def headline_all_time(spark: SparkSession, exports: str) -> DataFrame:
    """Full-history delivered revenue, units, orders, order value and active customers."""
    return business.headline_all_time(_wh(spark, exports))


def headline_period(spark: SparkSession, exports: str) -> DataFrame:
    """The headline figures for orders purchased within ``period``."""
    return business.headline_period(_wh(spark, exports))


def monthly_revenue_trend(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly revenue, orders, order value and change on the previous month with sales."""
    return business.monthly_revenue_trend(_wh(spark, exports))


def category_mix(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, units, orders, order value, share and freight ratio per category."""
    return business.category_mix(_wh(spark, exports))


def category_mom_material(spark: SparkSession, exports: str) -> DataFrame:
    """Category revenue against the period shifted back a month, change shown only for material
    categories; one scan with two conditional sums."""
    return business.category_mom_material(_wh(spark, exports))


def category_mom_total(spark: SparkSession, exports: str) -> DataFrame:
    """The total row of the category change table (no threshold, share 100)."""
    return business.category_mom_total(_wh(spark, exports))


def repeat_rate_lifetime(spark: SparkSession, exports: str) -> DataFrame:
    """Share of active customers with more than one delivered order, all dates."""
    return business.repeat_rate_lifetime(_wh(spark, exports))


def repeat_rate_period(spark: SparkSession, exports: str) -> DataFrame:
    """Share of active customers with more than one delivered order inside ``period``."""
    return business.repeat_rate_period(_wh(spark, exports))


def new_vs_returning(spark: SparkSession, exports: str) -> DataFrame:
    """Active customers of the period split by whether their first delivered purchase (global, from
    the customer dimension) lies inside the period."""
    return business.new_vs_returning(_wh(spark, exports))


def new_vs_returning_monthly(spark: SparkSession, exports: str) -> DataFrame:
    """Per month of the period, buyers whose first delivered purchase fell in that month against
    the rest; a person counts once per month they buy in."""
    return business.new_vs_returning_monthly(_wh(spark, exports))


def revenue_by_customer_state(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, active customers, revenue per customer and order value by the buyer's most recent
    state. Lines are reduced to person grain before the dimension join; an order belongs to one
    person, so distinct orders per state add up."""
    return business.revenue_by_customer_state(_wh(spark, exports))


def seller_concentration(spark: SparkSession, exports: str) -> DataFrame:
    """Selling sellers in the period and the revenue share of the ``n`` largest."""
    return business.seller_concentration(_wh(spark, exports))


def top_sellers(spark: SparkSession, exports: str) -> DataFrame:
    """The ``n`` sellers with the most delivered revenue (ties by seller id)."""
    return business.top_sellers(_wh(spark, exports))


def worst_sellers(spark: SparkSession, exports: str) -> DataFrame:
    """The ``n`` lowest-rated sellers with at least ``min_reviews`` reviews."""
    return business.worst_sellers(_wh(spark, exports))


def cancellation_rates(spark: SparkSession, exports: str) -> DataFrame:
    """Cancelled share of the period's orders, over all orders and over orders with lines."""
    return business.cancellation_rates(_wh(spark, exports))


def delivery_headline(spark: SparkSession, exports: str) -> DataFrame:
    """Average delivery days, on-time and late rates and the average review score of the period's
    delivered orders. Orders and reviews are aggregated separately and combined as two one-row
    frames, so reviews never multiply order figures."""
    return business.delivery_headline(_wh(spark, exports))


def review_gap(spark: SparkSession, exports: str) -> DataFrame:
    """Review counts and mean scores of on-time versus late delivered orders, and the gap between
    the unrounded means (rounded once, after subtracting)."""
    return business.review_gap(_wh(spark, exports))


def review_coverage_all_time(spark: SparkSession, exports: str) -> DataFrame:
    """Share of all delivered orders (with or without lines) that have a review."""
    return business.review_coverage_all_time(_wh(spark, exports))


def late_rate_by_state(spark: SparkSession, exports: str) -> DataFrame:
    """Delivered orders, average delivery days and late rate by the buyer's most recent state;
    orders are reduced to person grain before the dimension join."""
    return business.late_rate_by_state(_wh(spark, exports))


def monthly_delivery_trend(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly delivered orders, average delivery days and on-time rate."""
    return business.monthly_delivery_trend(_wh(spark, exports))


# Measures and report datasets


def kpi_table(spark: SparkSession, exports: str) -> DataFrame:
    """All 35 measures by month of the default period."""
    return _kpi_table(_wh(spark, exports), list(MEASURE_NAMES), ["year_month"], Filters()).orderBy("year_month")


def executive_cards(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, orders, order value, active customers, on-time rate, month-on-month change."""
    return reports.executive_cards(_wh(spark, exports))


def executive_monthly(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly revenue and orders, without the partial last month."""
    return reports.executive_monthly(_wh(spark, exports))


def executive_top_categories(spark: SparkSession, exports: str) -> DataFrame:
    """The ``n`` categories with the most revenue, ties at the cut kept."""
    return reports.executive_top_categories(_wh(spark, exports))


def executive_category_matrix(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, material month-on-month change and share per category, with a total row."""
    return reports.executive_category_matrix(_wh(spark, exports))


def category_cards(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, units, order value and freight ratio."""
    return reports.category_cards(_wh(spark, exports))


def category_top_trend(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly revenue of the ``n`` largest categories of the whole period."""
    return reports.category_top_trend(_wh(spark, exports))


def category_detail(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, units, orders, order value and share per category, with a total row."""
    return reports.category_detail(_wh(spark, exports))


def category_freight(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue and freight cost ratio per category."""
    return reports.category_freight(_wh(spark, exports))


def customer_cards(spark: SparkSession, exports: str) -> DataFrame:
    """Active, new and returning customers, repeat rate, revenue per customer, lifetime repeat rate."""
    return reports.customer_cards(_wh(spark, exports))


def customer_monthly(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly active customers and repeat rate (a repeat falls within the month)."""
    return reports.customer_monthly(_wh(spark, exports))


def customer_top_states(spark: SparkSession, exports: str) -> DataFrame:
    """The ``n`` customer states with the most revenue, ties at the cut kept."""
    return reports.customer_top_states(_wh(spark, exports))


def customer_region_detail(spark: SparkSession, exports: str) -> DataFrame:
    """Revenue, active customers, revenue per customer and order value per customer state."""
    return reports.customer_region_detail(_wh(spark, exports))


def seller_cards(spark: SparkSession, exports: str) -> DataFrame:
    """Selling sellers, top-ten revenue share, average review score, seller-scoped cancellation rate."""
    return reports.seller_cards(_wh(spark, exports))


def seller_top(spark: SparkSession, exports: str) -> DataFrame:
    """The ``n`` sellers with the most revenue, ties at the cut kept."""
    return reports.seller_top(_wh(spark, exports))


def seller_quality(spark: SparkSession, exports: str) -> DataFrame:
    """Per seller with lines: review count, score (shown from the minimum count), delivery days, revenue."""
    return reports.seller_quality(_wh(spark, exports))


def seller_worst(spark: SparkSession, exports: str) -> DataFrame:
    """Sellers with at least the minimum number of reviews, lowest score first, no row limit, plus
    a total row computed over those sellers only."""
    return reports.seller_worst(_wh(spark, exports))


def delivery_cards(spark: SparkSession, exports: str) -> DataFrame:
    """Average delivery days, on-time and late rates, average review score, review coverage."""
    return reports.delivery_cards(_wh(spark, exports))


def delivery_monthly(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly average delivery days and on-time rate of delivered orders."""
    return reports.delivery_monthly(_wh(spark, exports))


def delivery_by_state(spark: SparkSession, exports: str) -> DataFrame:
    """Late delivery rate (late / delivered orders) per customer state, highest first."""
    return reports.delivery_by_state(_wh(spark, exports))


def delivery_review_cards(spark: SparkSession, exports: str) -> DataFrame:
    """Mean review score of on-time versus late delivered orders and the gap."""
    return reports.delivery_review_cards(_wh(spark, exports))


# Follow-up analyses


def median_order_value(spark: SparkSession, exports: str) -> DataFrame:
    """Number of delivered orders, mean and exact median order value under the slicers."""
    return analyses.median_order_value(_wh(spark, exports))


def rolling_repeat_rate(spark: SparkSession, exports: str) -> DataFrame:
    """Twelve-month rolling repeat rate, one row per month of the period."""
    return analyses.rolling_repeat_rate(_wh(spark, exports))


def new_customer_trend(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly new and returning customers without the data set's first month, in which every buyer
    is necessarily new."""
    return analyses.new_customer_trend(_wh(spark, exports))


def repeat_rate_by_category(spark: SparkSession, exports: str) -> DataFrame:
    """Repeat rate of each category's buyers: more than one delivered order containing it."""
    return analyses.repeat_rate_by_category(_wh(spark, exports))


def repeat_rate_by_price_band(spark: SparkSession, exports: str) -> DataFrame:
    """Repeat rate per order-value band: a buyer repeats in a band with more than one delivered
    order whose value (sum of its delivered lines) falls in it."""
    return analyses.repeat_rate_by_price_band(_wh(spark, exports))


def seller_watchlist(spark: SparkSession, exports: str) -> DataFrame:
    """Every seller with enough reviews whose mean score is below ``threshold``."""
    return analyses.seller_watchlist(_wh(spark, exports), WATCHLIST_THRESHOLD)


def review_gap_matched(spark: SparkSession, exports: str) -> DataFrame:
    """Review gap between on-time and late deliveries within matched strata."""
    return analyses.review_gap_matched(_wh(spark, exports))


def revenue_yoy_by_month_state(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly revenue by customer state beside the revenue of the calendar month one and twelve
    months earlier, and both growth rates."""
    return analyses.revenue_yoy_by_month_state(_wh(spark, exports))


def customer_frequency_by_state(spark: SparkSession, exports: str) -> DataFrame:
    """Active and repeat customers, repeat rate, orders and revenue per customer by state."""
    return analyses.customer_frequency_by_state(_wh(spark, exports))


def cancellation_rate_monthly(spark: SparkSession, exports: str) -> DataFrame:
    """Monthly cancellation rate over all orders and over orders that have lines."""
    return analyses.cancellation_rate_monthly(_wh(spark, exports))


def review_coverage_by_category(spark: SparkSession, exports: str) -> DataFrame:
    """Per category: delivered orders with lines in it, how many were reviewed, coverage."""
    return analyses.review_coverage_by_category(_wh(spark, exports))


def seller_delivery_rates(spark: SparkSession, exports: str) -> DataFrame:
    """Per seller: orders carried, delivered orders, delivery days, late and cancellation rates."""
    return analyses.seller_delivery_rates(_wh(spark, exports))


def retention_cohorts(spark: SparkSession, exports: str) -> DataFrame:
    """How many of each month's new customers buy again, month by month."""
    return analyses.retention_cohorts(_wh(spark, exports))


def delivery_estimate_review(spark: SparkSession, exports: str) -> DataFrame:
    """Promised and actual delivery days per route, and the promise that 92 % of orders would keep."""
    return analyses.delivery_estimate_review(_wh(spark, exports))


def seller_score_drivers(spark: SparkSession, exports: str) -> DataFrame:
    """What sets each seller's review score apart: categories, late delivery or the seller."""
    return analyses.seller_score_drivers(_wh(spark, exports))


def cards_by_slicer_choice(spark: SparkSession, exports: str) -> DataFrame:
    """The headline cards as every category, customer state and seller state shows them."""
    return choices.cards_by_slicer_choice(_wh(spark, exports))


def seller_review_words(spark: SparkSession, exports: str) -> DataFrame:
    """The ten words that mark each seller's review messages."""
    return choices.seller_review_words(_wh(spark, exports), raw_from_folder(spark, exports).order_reviews)


def data_quality_log(spark: SparkSession, exports: str) -> DataFrame:
    """Every known kind of fault in the exports, with the rows it affects."""
    return diagnostics.data_quality_log(raw_from_folder(spark, exports), _staged(spark, exports), _wh(spark, exports))


def revenue_growth_drivers(spark: SparkSession, exports: str) -> DataFrame:
    """Why each category's monthly revenue differs from the year before."""
    return diagnostics.revenue_growth_drivers(_wh(spark, exports))


def seller_freight_comparison(spark: SparkSession, exports: str) -> DataFrame:
    """Each seller's freight beside what others charge for the same category and route."""
    return diagnostics.seller_freight_comparison(_wh(spark, exports))


def delivery_stage_breakdown(spark: SparkSession, exports: str) -> DataFrame:
    """Where late orders lose their time, against punctual ones, by customer state."""
    return diagnostics.delivery_stage_breakdown(_wh(spark, exports), raw_from_folder(spark, exports))


def repeat_purchase_diagnostic(spark: SparkSession, exports: str) -> DataFrame:
    """What first orders have in common that led to another within a year."""
    return diagnostics.repeat_purchase_diagnostic(_wh(spark, exports))


# Layer-writing jobs


def load_raw_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Store the raw layer and report the rows read per export."""
    store = pipeline.LayerStore(spark, output_root(spark, exports), run_id="raw-load")
    _, counts = pipeline.load_raw(store, exports)
    store.commit()
    return counts


def build_staging(spark: SparkSession, exports: str) -> DataFrame:
    """Store the raw and staging layers and report the staged row counts."""
    store = pipeline.LayerStore(spark, output_root(spark, exports), run_id="staging-build")
    raw, _ = pipeline.load_raw(store, exports)
    _, counts = pipeline.build_staging(store, raw)
    store.commit()
    return counts


def build_warehouse(spark: SparkSession, exports: str) -> DataFrame:
    """Store the raw, staging and warehouse layers and report the warehouse row counts."""
    result = pipeline.refresh(spark, exports, output_root(spark, exports))
    return quality.warehouse_row_counts(result.warehouse)


def warehouse_refresh(spark: SparkSession, exports: str) -> DataFrame:
    """Full rebuild of the stored layers; returns the control figures."""
    return pipeline.refresh(spark, exports, output_root(spark, exports)).control_figures


def publish_report_datasets(spark: SparkSession, exports: str) -> DataFrame:
    """Refresh, then write the twenty report datasets; returns their row counts."""
    root = output_root(spark, exports)
    pipeline.refresh(spark, exports, root)
    return pipeline.publish_report(spark, root)


def run_comparison(spark: SparkSession, exports: str) -> DataFrame:
    """Refresh, then compare the control figures with those kept from the load before."""
    kept = spark.read.parquet(f"{exports.rstrip('/')}/control_figures.parquet")
    return quality.run_comparison(quality.latest_control_figures(kept), warehouse_refresh(spark, exports))


def monthly_reporting_run(spark: SparkSession, exports: str) -> DataFrame:
    """The whole monthly run in a folder of its own; returns every stored table with its rows and copies."""
    kept = spark.read.parquet(f"{exports.rstrip('/')}/control_figures.parquet")
    root = f"{output_root(spark, exports)}/monthly-{uuid.uuid4().hex}"
    return pipeline.monthly_run(spark, exports, root, quality.latest_control_figures(kept))
