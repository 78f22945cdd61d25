"""The product dimension, updated incrementally from timestamped catalog syncs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.money import decimals_to_doubles
from trustmart.incremental.ledger import LAYER, new_batches
from trustmart.models.staging import PRODUCT_TIEBREAKERS, clean_products
from trustmart.operators.dedupe import highest_price_first, keep_first
from trustmart.sources.inputs import PRODUCT_FIELDS
from trustmart.sources.warehouse import Warehouse


class ProductDimension:
    """Dimension table holding the latest sync for each product, regardless of arrival order.

    The raw record is retained in ``delivered`` because ties with later arrivals are broken on the raw text.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(LAYER, "products")

    def read(self) -> DataFrame:
        return self.table.read().drop("delivered")

    def take_new(self, syncs: DataFrame) -> None:
        """Apply only unprocessed extracts, regardless of age, in one batch per calendar year."""
        for _, extracts, batch_df in new_batches(
            syncs, self.table.version().notes, lambda day: str(day.year)
        ):
            self.apply(batch_df, extracts=extracts)
        if not self.table.exists():
            self.apply(syncs)

    def apply(
        self,
        syncs: DataFrame,
        batch: str | None = None,
        extracts: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert a batch of syncs, keeping the latest record per product and breaking ties by highest price first."""
        candidates = syncs.filter(F.isnotnull("product_id")).select(
            *PRODUCT_FIELDS, "synced_at", F.col("synced_at").alias("first_synced_at")
        )
        batch_keys = candidates.select("product_id").distinct()
        if self.table.exists():
            existing_df = self.table.read().join(batch_keys, "product_id", "left_semi")
            candidates = candidates.unionByName(
                existing_df.select("delivered.*", "synced_at", "first_synced_at")
            )

        latest_first = [
            F.desc("synced_at"),
            *highest_price_first("unit_price_raw", PRODUCT_TIEBREAKERS),
        ]
        latest_syncs = keep_first(
            candidates.drop("first_synced_at"), ["product_id"], latest_first
        )
        first_sync_times = candidates.groupBy("product_id").agg(
            F.min("first_synced_at").alias("first_synced_at")
        )
        products = latest_syncs.join(first_sync_times, "product_id").withColumn(
            "delivered", F.struct(*PRODUCT_FIELDS)
        )
        applied_extracts = {**self.table.version().notes, **(extracts or {})}
        self.table.merge(
            decimals_to_doubles(clean_products(products)),
            batch_keys,
            batch=batch,
            notes=applied_extracts,
        )
