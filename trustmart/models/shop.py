"""The shop's model dependency graph, from input tables to marts."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from trustmart.models import lines, marts, staging
from trustmart.models.relations import MARTS, MODELS, RELATIONS
from trustmart.policy import REPORT_DATE
from trustmart.session import run_concurrently, scratch_table
from trustmart.sources.inputs import SCHEMAS, read_input
from trustmart.sources.tables import MissingTableError, Version
from trustmart.sources.warehouse import Warehouse, to_storage_schema, publish_view

VIEW_LAYERS = {
    name: relation.layer
    for name, relation in RELATIONS.items()
    if relation.kind == "view"
}

# Raw table and staging function for each model that can be staged by shuffling only potential duplicates.
_IN_PLACE_STAGING_MODELS = {
    "stg_orders": ("raw_orders", staging.stg_orders_in_place),
    "stg_customers": ("raw_customers", staging.stg_customers_in_place),
}


class MissingWarehouseError(MissingTableError):
    """Raised when no build has published the marts at the warehouse location."""


class Shop:
    """The relations derived from a set of input tables, as of a reporting date.

    ``source`` loads an input table by name. Each relation is a lazy DataFrame created on first access, so
    a job reads only the inputs it needs. ``shop[name]`` looks up either an input table or a relation.
    """

    def __init__(self, source: Callable[[str], DataFrame], today: date = REPORT_DATE):
        self._source = source
        self.today = today

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, today: date = REPORT_DATE
    ) -> Self:
        """Derive the relations from a folder of Parquet input tables."""
        return cls(partial(read_input, spark, data_dir), today)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, today: date) -> Self:
        """Derive the relations from the raw layer of a warehouse."""
        return cls(lambda name: warehouse.table("raw", name).read(), today)

    def __getitem__(self, name: str) -> DataFrame:
        return self._source(name) if name in SCHEMAS else getattr(self, name)

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a new shop with the same inputs and the given relations overridden."""
        shop = type(self)(self._source, self.today)
        vars(shop).update(overrides)
        return shop

    def for_one_pass(self) -> Self:
        """Return a new shop with the same inputs, optimised for jobs that read the order lines only once."""
        return self.replacing(stg_orders=self._to_store("stg_orders"))

    def _to_store(self, name: str) -> DataFrame:
        if name in vars(self) or name not in _IN_PLACE_STAGING_MODELS:
            return self[name]
        raw_table, staging_fn = _IN_PLACE_STAGING_MODELS[name]
        return staging_fn(self[raw_table])

    def keep(self, *names: str) -> Self:
        """Eagerly materialise the named relations so that relations derived afterwards reuse the results."""
        dfs = [self._to_store(name) for name in names]
        if dfs:
            vars(self).update(
                zip(
                    names,
                    run_concurrently(dfs[0].sparkSession, scratch_table, dfs),
                    strict=True,
                )
            )
        return self

    def draft(self, warehouse: Warehouse, *names: str) -> dict[str, Version]:
        """Like :meth:`keep`, but write draft versions to the target tables, hidden from readers until :meth:`commit`."""
        dfs = {
            name: to_storage_schema(self._to_store(name), RELATIONS[name].comments)
            for name in names
        }

        def write_draft(name: str) -> Version:
            table = RELATIONS[name].table(warehouse)
            draft = table.draft(dfs[name])
            setattr(self, name, table.rows_of(draft))
            return draft

        return dict(
            zip(
                names,
                run_concurrently(warehouse.spark, write_draft, names),
                strict=True,
            )
        )

    def commit(
        self,
        warehouse: Warehouse,
        drafts: Mapping[str, Version],
        batch: str | None = None,
    ) -> None:
        """Commit the drafts of a full build, recording the ``raw_orders`` version they were built from."""
        source_versions = {
            "raw_orders": warehouse.table("raw", "raw_orders").version().number
        }
        for name, draft in drafts.items():
            relation = RELATIONS[name]
            relation.table(warehouse).commit(
                draft,
                batch=batch,
                description=relation.description,
                notes=source_versions,
            )
            publish_view(self[name], relation.layer, name)

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Write a relation to its layer without running data tests, and return the published DataFrame."""
        return RELATIONS[name].publish(warehouse, self[name])

    def with_published(self, warehouse: Warehouse) -> Self:
        """Load published relations instead of recomputing them. The marts must already be published."""
        for name in MODELS:
            table = RELATIONS[name].table(warehouse)
            if table.exists():
                setattr(self, name, table.read())
            elif name in MARTS:
                raise MissingWarehouseError(
                    f"{warehouse.root} holds no {name}; run a build first."
                )
        return self

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self["raw_orders"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self["raw_customers"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self["raw_products"])

    @cached_property
    def priced_lines(self) -> DataFrame:
        """Staged orders with order date and line revenue, before any dimension joins."""
        return lines.with_line_revenue(self.stg_orders)

    @cached_property
    def customer_lines(self) -> DataFrame:
        """Order lines enriched with customer columns only, avoiding the product join."""
        return lines.with_customer(self.priced_lines, self.stg_customers)

    @cached_property
    def int_order_lines(self) -> DataFrame:
        return lines.int_order_lines(
            self.stg_orders, self.stg_customers, self.stg_products
        )

    @cached_property
    def mart_daily_revenue(self) -> DataFrame:
        return marts.mart_daily_revenue(self.priced_lines)

    @cached_property
    def mart_customer_lifetime_value(self) -> DataFrame:
        return marts.mart_customer_lifetime_value(
            self.priced_lines, self.stg_customers, self.today
        )
