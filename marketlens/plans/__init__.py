"""Query plans: slicers and measures, business queries, report datasets, analyses,
and the refresh / publish pipeline."""
