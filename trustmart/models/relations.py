"""Metadata for warehouse relations: layer, description, column comments and upstream dependencies."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from trustmart.sources.tables import Table
from trustmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Relation:
    """A warehouse table or view. Staging and intermediate relations are views over the last published data."""

    name: str
    layer: str
    description: str
    depends_on: tuple[str, ...] = ()
    comments: Mapping[str, str] = field(default_factory=dict)

    @property
    def kind(self) -> str:
        return "view" if self.layer in ("staging", "intermediate") else "table"

    def table(self, warehouse: Warehouse, partition_by: Column | None = None) -> Table:
        return warehouse.table(self.layer, self.name, partition_by, shared=True)

    def publish(
        self, warehouse: Warehouse, df: DataFrame, batch: str | None = None, **notes
    ) -> DataFrame:
        """Overwrite the relation's data, description and column comments, and return the published DataFrame."""
        return warehouse.publish_table(
            df, self.layer, self.name, self.description, self.comments, batch, notes
        )


LINE_COMMENTS = {
    "order_line_id": "The line's id, exactly as delivered.",
    "order_id": "The order that the line belongs to.",
    "order_date": "The day on which the line was ordered.",
    "customer_id": "The buyer as the order names them; may be null or unknown to the CRM.",
    "product_id": "The product as the order names it; may be null or missing from the catalog.",
    "quantity": "Units ordered; always positive.",
    "unit_price": "The price paid per unit, in the line's currency; never negative.",
    "unit_price_usd": "The price paid per unit at the static rate, unrounded; null without a rate.",
    "currency": "The currency code, trimmed and upper-cased.",
    "status": "The state of the line, trimmed and lower-cased. Only completed lines are revenue.",
    "created_at": "The time of the line's latest event, without a zone.",
    "line_revenue_usd": "Quantity times the USD price, to the cent; null without a rate.",
    "customer_country": "The customer's current country; null for an orphan.",
    "product_category": "The product's category; null if the catalog lacks the product.",
    "product_name": "The product's name; null if the catalog lacks the product.",
    "is_orphan_order": "True if no surviving account has the line's customer id.",
}
CUSTOMER_COMMENTS = {
    "customer_id": "The CRM account that survives for its email.",
    "first_name": "The given name, trimmed.",
    "last_name": "The family name, trimmed.",
    "email": "Trimmed and lower-cased; null if the CRM has none.",
    "country": "The account's current country, or Unknown.",
    "signup_date": "When the surviving account was opened.",
    "updated_at": "When the CRM last edited the account.",
}
PRODUCT_COMMENTS = {
    "product_id": "The catalog's id, exactly as delivered.",
    "sku": "The stock keeping unit, trimmed; null if blank.",
    "product_name": "The name, trimmed.",
    "category": "The category, or Uncategorized.",
    "unit_price_usd": "The list price; null if blank or unreadable.",
}
MART_COMMENTS = CUSTOMER_COMMENTS | {
    "date_day": "The day on which the lines were ordered.",
    "orders": "Orders with a completed line on this day. Do not add up across days.",
    "order_lines": "Completed lines, including those that could not be priced.",
    "revenue_usd": "Exact total of the priced lines; null if none could be priced.",
    "avg_order_value_usd": "Revenue per order, to the cent.",
    "rate_basis": "Whether the day is priced at the static rates or was restated at daily ones.",
    "first_order_date": "The earliest day with a completed line.",
    "last_order_date": "The latest day with a completed line.",
    "total_orders": "Orders with a completed line of this customer.",
    "lifetime_revenue_usd": "Exact total of the customer's priced lines; null if none could be priced.",
    "days_since_last_order": "Days from the latest order to the reporting date.",
}

STAGED = ("stg_orders", "stg_customers", "stg_products")
MARTS = ("mart_daily_revenue", "mart_customer_lifetime_value")
MODELS = (*STAGED, "int_order_lines", *MARTS)

RELATIONS = {
    relation.name: relation
    for relation in (
        Relation(
            "raw_orders",
            "raw",
            "Order-line events as delivered, with their copies and corrections.",
        ),
        Relation(
            "raw_customers", "raw", "The accounts of the latest CRM dump, as delivered."
        ),
        Relation(
            "raw_products",
            "raw",
            "The rows of the latest catalog extract, as delivered.",
        ),
        Relation(
            "stg_orders",
            "staging",
            "The latest event of each line, if valid.",
            ("raw_orders",),
            LINE_COMMENTS,
        ),
        Relation(
            "stg_customers",
            "staging",
            "The earliest account per email.",
            ("raw_customers",),
            CUSTOMER_COMMENTS,
        ),
        Relation(
            "stg_products",
            "staging",
            "One catalog row per product.",
            ("raw_products",),
            PRODUCT_COMMENTS,
        ),
        Relation(
            "int_order_lines",
            "intermediate",
            "Every staged line, in every status, with its revenue, customer and product.",
            STAGED,
            LINE_COMMENTS,
        ),
        Relation(
            "mart_daily_revenue",
            "marts",
            "What the shop earned on each day that has a completed order line.",
            ("int_order_lines",),
            MART_COMMENTS,
        ),
        Relation(
            "mart_customer_lifetime_value",
            "marts",
            "What each known customer has bought so far, and how recently.",
            ("int_order_lines", "stg_customers"),
            MART_COMMENTS,
        ),
        Relation(
            "customers_snapshot",
            "snapshots",
            "Every version of each account.",
            ("stg_customers",),
        ),
        Relation(
            "quality_report",
            "audit",
            "The verdicts of the data tests in the latest run.",
        ),
        Relation(
            "health_report", "audit", "The verdicts of the health checks in all runs."
        ),
    )
}
