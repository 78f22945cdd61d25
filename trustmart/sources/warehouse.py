"""Warehouse layout, with one folder per layer to keep raw data separate from trusted data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.functions.money import decimals_to_doubles
from trustmart.session import new_workspace_path
from trustmart.sources.tables import Table

# Internal columns that are stored in tables but excluded from views.
METADATA_COLUMNS = ("last_changed_batch",)


def view_name(layer: str, name: str) -> str:
    """The name under which SQL finds a relation of a layer, such as ``staging__stg_orders``."""
    return f"{layer}__{name}"


def to_published_schema(df: DataFrame) -> DataFrame:
    """Convert to the user-facing schema: cast decimals to doubles and drop metadata columns."""
    return decimals_to_doubles(df).drop(*METADATA_COLUMNS)


def to_storage_schema(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Convert to the storage schema, attaching the column comments that ``DESCRIBE`` shows."""
    metadata = {column: {"comment": comment} for column, comment in comments.items()}
    commented_columns = [
        F.col(column).alias(column, metadata=metadata.get(column, {}))
        for column in df.columns
    ]
    return decimals_to_doubles(df, keep_exact=True).select(*commented_columns)


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Register ``df`` as a temporary view with the published schema, and return the view's DataFrame."""
    published = to_published_schema(df)
    published.createOrReplaceTempView(view_name(layer, name))
    return published


class Warehouse:
    """The tables under ``root``, which defaults to a new workspace in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_workspace_path(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(
        self,
        layer: str,
        name: str,
        partition_by: Column | None = None,
        shared: bool = False,
    ) -> Table:
        return Table(self.spark, self.path(layer, name), partition_by, shared)

    def publish_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        description: str | None = None,
        comments: Mapping[str, str] | None = None,
        batch: str | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite a table and its comments, register it as a temporary view, and return the published rows."""
        table = self.table(layer, name)
        table.replace(
            to_storage_schema(df, comments or {}),
            batch=batch,
            description=description,
            notes=notes,
        )
        return publish_view(table.read(), layer, name)
