"""tidewater: an order-analytics lake and market-quote capture built on Spark.

The package lands raw order-platform exports as bronze Parquet, cleans them
into typed silver tables, computes monthly and per-state delivery KPIs (gold),
checks each layer, registers the tables in the Spark catalog, publishes gold
to a served table atomically, and captures 15-minute quote snapshots with
Structured Streaming.

Every transform is a ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so Catalyst can push filters into scans, prune columns and
plan shuffles.  Paths, statuses, thresholds and tickers are parameters.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
