"""isobar: daily per-entity time series on Spark.

The first application is per-city weather: landed forecast-service responses are decoded
into typed daily rows, loaded idempotently behind data-quality gates, deduplicated, gap
filled and turned into rolling metrics, per-city summaries, dashboard series and a
type-2 version history. Every step is a DataFrame-to-DataFrame function, so Catalyst
plans the whole chain and the work runs on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
