"""lakeshore: an order-and-customer lakehouse and clinical analytics toolkit on Spark.

Layers:
  landing files -> raw tables (append-only, audit columns)
  raw -> refined tables (cleaned, deduplicated, upserted, versioned)
  refined -> marts (daily customer, daily product, lifetime value)
plus data-quality checks, table upkeep, streaming ingestion and longitudinal
patient features with risk models.

Every transform takes and returns DataFrames; only sinks run actions.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
