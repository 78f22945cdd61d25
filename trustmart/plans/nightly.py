"""Nightly pipeline: load, build, snapshot, test and monitor, treating failed checks as warnings.

Writes are idempotent: each carries the run ID, which a table accepts only once. To resume an interrupted
run, run it again. Committed tables are not recomputed, and no history or log rows are duplicated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.money import MONEY_TYPE, decimals_to_doubles
from trustmart.history.snapshots import CustomerSnapshot
from trustmart.models.relations import MARTS, RELATIONS, STAGED
from trustmart.models.shop import Shop
from trustmart.operators.joins import union_all
from trustmart.plans.layers import expose, store_dictionary
from trustmart.quality import health
from trustmart.quality.data_tests import (
    DataTest,
    quality_report,
    standard_tests,
    store_results,
)
from trustmart.sources.extracts import load_extracts
from trustmart.sources.warehouse import Warehouse, publish_view

STEPS = ("load", "build", "snapshot", "test", "monitor")


class NightlyRun:
    """A pipeline run for one date. To reprocess a completed date with corrected extracts, pass a new ``run_id``."""

    def __init__(
        self,
        warehouse: Warehouse,
        extract_dir: str,
        today: date,
        run_id: str | None = None,
        extra_tests: Sequence[DataTest] = (),
        extra_checks: Sequence[health.HealthCheck] = (),
    ):
        self._warehouse = warehouse
        self._extract_dir = extract_dir
        self._shop = Shop.from_warehouse(warehouse, today)
        self._run_id = run_id or f"nightly-{today}"
        self._tests = [*standard_tests(today), *extra_tests]
        self._checks = [*health.STANDARD_CHECKS, *extra_checks]

    def run(self, last_step: str = STEPS[-1]) -> None:
        """Run the steps in order, up to and including ``last_step``."""
        steps = (self._load, self._build, self._snapshot, self._test, self._monitor)
        for step in steps[: STEPS.index(last_step) + 1]:
            step()
        store_dictionary(self._warehouse, self._tests)

    def summary(self) -> DataFrame:
        """Return each relation's row count after a complete run, with revenue and failure counts where applicable."""
        relations = expose(self._warehouse)
        metrics = _summary_metrics()
        summaries = union_all(
            relations[name].agg(
                F.lit(name).alias("relation"),
                F.lit(relation.layer).alias("layer"),
                F.count("*").alias("row_count"),
                *metrics.get(name, []),
            )
            for name, relation in RELATIONS.items()
        )
        return decimals_to_doubles(summaries).select(
            "relation", "layer", "row_count", "revenue_usd", "failures"
        )

    def _load(self) -> None:
        load_extracts(self._warehouse, self._extract_dir, self._run_id)

    def _build(self) -> None:
        for layer in (STAGED, ("int_order_lines", *MARTS)):
            tables = {name: RELATIONS[name].table(self._warehouse) for name in layer}
            committed = {
                name: table.read()
                for name, table in tables.items()
                if table.has_batch(self._run_id)
            }
            vars(self._shop).update(committed)
            drafts = self._shop.draft(
                self._warehouse, *[name for name in layer if name not in committed]
            )
            self._shop.commit(self._warehouse, drafts, self._run_id)

    def _snapshot(self) -> None:
        snapshot = CustomerSnapshot(self._warehouse)
        snapshot.apply(self._shop.stg_customers, self._run_id)
        publish_view(snapshot.read(), "snapshots", "customers_snapshot")

    def _test(self) -> None:
        store_results(
            self._warehouse,
            quality_report(self._shop, self._tests, stored=True),
            self._run_id,
        )

    def _monitor(self) -> None:
        health.append_health_log(
            self._warehouse,
            health.health_report(self._shop, self._checks),
            self._run_id,
        )


def _summary_metrics() -> dict[str, list[Column]]:
    amounts = {
        "int_order_lines": F.when(
            F.col("status") == "completed", F.col("line_revenue_usd")
        ),
        "mart_daily_revenue": F.col("revenue_usd"),
        "mart_customer_lifetime_value": F.col("lifetime_revenue_usd"),
    }
    failures = [F.count_if(F.col("status") == "FAIL").alias("failures")]
    revenue = {
        name: [F.sum(amount.cast(MONEY_TYPE)).alias("revenue_usd")]
        for name, amount in amounts.items()
    }
    return revenue | {"quality_report": failures, "health_report": failures}
