"""Streaming upserts into the ledger, its dependent tables and the customer history.

Corrections can arrive months late, so a watermark cannot safely expire this state. It is kept in
tables rather than in the state store, and each micro-batch runs the same merge as a scheduled load.
"""

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from trustmart.history.snapshots import CustomerSnapshot
from trustmart.incremental.ledger import Dependent, OrderLedger
from trustmart.sources.warehouse import Warehouse
from trustmart.streaming.landing import LandingZone


def upsert_orders(
    landing: LandingZone, warehouse: Warehouse, dependents: Sequence[Dependent]
) -> StreamingQuery:
    """Upsert order events into the ledger and its dependent tables. Events may arrive out of order."""
    ledger = OrderLedger(warehouse, dependents)
    return landing.follow(
        landing.read(warehouse.spark, "raw_orders"),
        warehouse,
        "order_ledger",
        ledger.apply,
    )


def upsert_customer_history(
    landing: LandingZone, warehouse: Warehouse
) -> StreamingQuery:
    """Update the SCD Type 2 history from customer extracts, which must arrive complete and in date order."""
    if landing.files_per_batch:
        raise ValueError(
            "A limit on files per batch could split a dump, whose accounts compete for their emails."
        )
    extracts = landing.read(warehouse.spark, "customer_extracts")
    return landing.follow(
        extracts,
        warehouse,
        "customers_snapshot",
        CustomerSnapshot(warehouse).apply_dumps,
    )
