"""Lake layout: where each layer's tables live.

A lake is a root folder (local, HDFS or ``s3a://``) with one sub-folder per
layer, optionally a dataset folder, and one Parquet folder per table::

    <root>/bronze/orders         <root>/silver/orders         <root>/gold/monthly_kpis
    <root>/bronze/shop/orders    (with dataset "shop")

Catalog requests name locations relative to the lake as ``lake://<path>``;
``Lake.resolve`` turns them into paths under the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from tidewater.sources.lake import ObjectStore

LAKE_SCHEME = "lake://"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

BRONZE_ENTITIES = ("orders", "customers", "products", "order_items")
SILVER_TABLES = ("orders", "customers")
GOLD_TABLES = ("monthly_kpis", "state_kpis")

# Which raw input table feeds which bronze entity.
SOURCE_TABLES = {
    "orders": "order_feed",
    "customers": "customer_feed",
    "products": "product_feed",
    "order_items": "order_line_feed",
}


@dataclass(frozen=True)
class Lake:
    """A lake root and, optionally, the object store that holds it."""

    root: str
    store: ObjectStore | None = None
    dataset: str | None = None

    def path(self, layer: str, table: str) -> str:
        middle = f"/{self.dataset}" if self.dataset else ""
        return f"{self.root.rstrip('/')}/{layer}{middle}/{table}"

    def resolve(self, location: str) -> str:
        """A ``lake://`` location as a path under the root; other locations are returned unchanged."""
        if location.startswith(LAKE_SCHEME):
            return f"{self.root.rstrip('/')}/{location[len(LAKE_SCHEME):].strip('/')}"
        return location

    def bronze(self, entity: str) -> str:
        return self.path(BRONZE, entity)

    def silver(self, table: str) -> str:
        return self.path(SILVER, table)

    def gold(self, table: str) -> str:
        return self.path(GOLD, table)
