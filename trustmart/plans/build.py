"""Build with data quality gates: skip everything downstream of a relation that is unreadable or fails a test."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from trustmart.history.snapshots import CustomerSnapshot
from trustmart.models.relations import MARTS, MODELS, STAGED
from trustmart.models.shop import Shop
from trustmart.operators.cleaning import UnparseableValueError, require_parseable
from trustmart.plans.layers import store_dictionary
from trustmart.quality.data_tests import DataTest, quality_report, standard_tests
from trustmart.session import run_concurrently, create_small_df
from trustmart.sources.extracts import load_extract
from trustmart.sources.inputs import (
    CUSTOMER_DATE_TYPES,
    EXTRACT_FIELDS,
    ORDER_NUMERIC_TYPES,
    PRODUCT_PRICE_TYPES,
    SCHEMAS,
)
from trustmart.sources.warehouse import Warehouse, publish_view

logger = logging.getLogger(__name__)

# Maps each staging relation to its raw source table and the column types that must parse.
STRICT_INPUTS = {
    "stg_orders": ("raw_orders", ORDER_NUMERIC_TYPES),
    "stg_customers": ("raw_customers", CUSTOMER_DATE_TYPES),
    "stg_products": ("raw_products", PRODUCT_PRICE_TYPES),
}
RELATIONS = (*EXTRACT_FIELDS, *MODELS, "customers_snapshot")


@dataclass(frozen=True)
class BuildOutcome:
    """A relation's build result: ``ok``, ``failed`` (test failure), ``error`` (invalid input) or ``skipped``."""

    status: str
    row_count: int | None = None
    failed_tests: int | None = None


class GatedBuild:
    """A single warehouse build. A relation replaces its published version only after its tests pass."""

    def __init__(
        self, warehouse: Warehouse, today: date, extra_tests: Sequence[DataTest] = ()
    ):
        self._warehouse = warehouse
        self._shop = Shop(self._raw_table, today)
        self._tests = [*standard_tests(today), *extra_tests]
        self._outcomes = dict.fromkeys(RELATIONS, BuildOutcome("skipped"))

    def run(self, extract_dir: str) -> DataFrame:
        """Build the relations whose upstream checks pass, and return the outcome of every relation."""
        spark = self._warehouse.spark
        self._build(
            list(
                compress(
                    STAGED,
                    run_concurrently(
                        spark, partial(self._load_input, extract_dir), STAGED
                    ),
                )
            )
        )
        if self._all_ok(*STAGED):
            self._build(["int_order_lines"])
        if self._all_ok("int_order_lines"):
            self._build(MARTS)
        if self._all_ok("stg_customers"):
            self._snapshot()
        if any(outcome.status == "ok" for outcome in self._outcomes.values()):
            store_dictionary(self._warehouse, self._tests)
        report = [(name, *astuple(outcome)) for name, outcome in self._outcomes.items()]
        return create_small_df(
            spark,
            report,
            "relation string, status string, row_count long, failed_tests long",
        )

    def _all_ok(self, *names: str) -> bool:
        return all(self._outcomes[name].status == "ok" for name in names)

    def _raw_table(self, name: str) -> DataFrame:
        """Read a raw table. If it was never loaded, return an empty DataFrame so that tests against it fail."""
        table = self._warehouse.table("raw", name)
        return (
            table.read()
            if table.exists()
            else create_small_df(table.spark, [], SCHEMAS[name])
        )

    def _load_input(self, extract_dir: str, name: str) -> bool:
        """Load the source extract of a staging relation, and return whether it loaded and parsed successfully."""
        raw_table, column_types = STRICT_INPUTS[name]
        try:
            load_extract(self._warehouse, extract_dir, raw_table)
        except (PySparkException, Py4JJavaError) as error:
            logger.error("%s cannot be loaded: %s", raw_table, error)
            self._outcomes[raw_table] = BuildOutcome("error")
            return False
        self._outcomes[raw_table] = BuildOutcome("ok", self._shop[raw_table].count(), 0)
        try:
            require_parseable(self._shop[raw_table], column_types)
        except UnparseableValueError as error:
            logger.error("%s cannot be built: %s", name, error)
            self._outcomes[name] = BuildOutcome("error")
            return False
        return True

    def _failed_tests(self, names: Sequence[str]) -> list[DataTest]:
        tests = {test.name: test for test in self._tests if test.relation in names}
        if not tests:
            return []
        failures = (
            quality_report(self._shop, tests.values(), stored=True)
            .filter("status = 'FAIL'")
            .collect()
        )
        for failure in failures:
            logger.warning(
                "%s found %d violations", failure.test_name, failure.failures
            )
        return [tests[failure.test_name] for failure in failures]

    def _build(self, names: Sequence[str]) -> None:
        drafts = self._shop.draft(self._warehouse, *names)
        failed_tests = self._failed_tests(names)
        for name in names:
            num_failed = sum(test.relation == name for test in failed_tests)
            self._outcomes[name] = BuildOutcome(
                "failed" if num_failed else "ok", self._shop[name].count(), num_failed
            )
            if not num_failed:
                self._shop.commit(self._warehouse, {name: drafts[name]})

    def _snapshot(self) -> None:
        snapshot = CustomerSnapshot(self._warehouse)
        snapshot.apply(self._shop.stg_customers)
        history = publish_view(snapshot.read(), "snapshots", "customers_snapshot")
        self._outcomes["customers_snapshot"] = BuildOutcome("ok", history.count(), 0)
