"""marketlens: marketplace analytics as plain Spark DataFrame jobs.

Raw order, customer, product, seller and review exports are staged with quarantine
tables, modelled as a star schema, and reported as revenue, retention, seller-quality
and delivery figures that can be sliced by period, category and region.

Layout:
    sources/    declared raw schemas, loading of exports, versioned layer storage
    operators/  staging (cleaning and quarantine), warehouse model, quality checks
    functions/  column helpers: exact rounding, safe ratios, calendar arithmetic
    plans/      slicers, the 35 measures, business queries, report datasets,
                follow-up analyses and the refresh / publish pipeline
"""

from marketlens.params import DEFAULT_CALENDAR, DEFAULT_PERIOD, Filters, Period

__all__ = ["DEFAULT_CALENDAR", "DEFAULT_PERIOD", "Filters", "Period"]
