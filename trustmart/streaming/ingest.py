"""Ingest order events as a stream, routing each to staging or quarantine.

Both tables are Spark file sinks, whose commit logs guarantee exactly-once writes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trustmart.functions.money import decimals_to_doubles
from trustmart.models.staging import clean_orders, order_validation_rules
from trustmart.operators.cleaning import (
    with_pushdown_barrier,
    filter_valid_rows,
    first_failed_rule,
)
from trustmart.sources.warehouse import Warehouse
from trustmart.streaming.landing import LandingZone

_TABLE_NAME = "order_events"


def ingest_orders(landing: LandingZone, warehouse: Warehouse) -> list[StreamingQuery]:
    """Append cleaned valid events to the staging layer, and quarantine invalid events unchanged."""
    raw = landing.read(warehouse.spark, "raw_orders")
    events = clean_orders(raw.withColumn("delivered", F.struct(*raw.columns)))
    reason = first_failed_rule(order_validation_rules()).alias("reason")
    routes = {
        "staging": decimals_to_doubles(
            filter_valid_rows(
                with_pushdown_barrier(events.drop("delivered")),
                order_validation_rules(),
            )
        ),
        "quarantine": events.select("delivered.*", reason).filter(
            F.isnotnull("reason")
        ),
    }
    return [
        landing.writer(df, warehouse, f"{layer}_{_TABLE_NAME}")
        .format("parquet")
        .start(warehouse.path(layer, _TABLE_NAME))
        for layer, df in routes.items()
    ]


def build_ingest_report(warehouse: Warehouse) -> DataFrame:
    """Count ingested rows by extract date and outcome."""

    def read_layer(layer: str, schema: str) -> DataFrame:
        return warehouse.spark.read.schema(schema).parquet(
            warehouse.path(layer, _TABLE_NAME)
        )

    accepted = read_layer("staging", "extract_date date").withColumn(
        "reason", F.lit("accepted")
    )
    ingested = accepted.unionByName(
        read_layer("quarantine", "extract_date date, reason string")
    )
    return ingested.groupBy("extract_date", F.col("reason").alias("outcome")).agg(
        F.count("*").alias("row_count")
    )
