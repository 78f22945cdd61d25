"""Identity resolution: use email addresses to find accounts that belong to the same person.

Accounts are linked to one representative per email rather than pairwise, so a placeholder address
shared by many accounts costs no more than if each had a distinct address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.money import sum_or_zero
from trustmart.models.lines import recognized_lines
from trustmart.models.marts import order_totals
from trustmart.operators.cleaning import normalize_email
from trustmart.operators.graph import connected_components
from trustmart.operators.joins import lookup_join
from trustmart.session import materialize


def account_survivors(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Map each account to its normalized ``email`` and the ``survivor_id`` retained by staging deduplication."""
    accounts = normalize_email(raw_customers).select("customer_id", "email")
    survivors = customers.select("email", F.col("customer_id").alias("survivor_id"))
    return lookup_join(accounts, survivors, ["email"]).select(
        "customer_id",
        F.coalesce("survivor_id", "customer_id").alias("survivor_id"),
        "email",
    )


def merged_lifetime_value(lines: DataFrame, survivors: DataFrame) -> DataFrame:
    """Compute lifetime value, attributing orders from duplicate accounts to the surviving account."""
    account_counts = survivors.groupBy("survivor_id", "email").agg(
        F.count("*").alias("accounts")
    )
    recovered_revenue = F.when(
        F.col("customer_id") != F.col("survivor_id"), F.col("line_revenue_usd")
    )
    totals = (
        lookup_join(
            recognized_lines(lines), survivors.drop("email"), ["customer_id"], "inner"
        )
        .groupBy("survivor_id")
        .agg(
            *order_totals(),
            sum_or_zero(recovered_revenue).alias("recovered_revenue_usd")
        )
    )
    return account_counts.join(totals, "survivor_id").withColumnRenamed(
        "survivor_id", "customer_id"
    )


def identity_groups(customer_extracts: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by any current or historical email."""
    account_emails = materialize(
        normalize_email(customer_extracts).select("customer_id", "email").distinct()
    )
    representatives = materialize(
        account_emails.dropna()
        .groupBy("email")
        .agg(F.min("customer_id").alias("first_holder"))
    )
    edges = lookup_join(account_emails, representatives, ["email"], "inner")
    components = connected_components(edges, "customer_id", "first_holder").toDF(
        "customer_id", "component"
    )

    # Accounts sharing an email are in the same component, so count each email once, on its representative account.
    email_counts = representatives.groupBy(
        F.col("first_holder").alias("customer_id")
    ).agg(F.count("*").alias("first_held"))
    accounts = materialize(
        account_emails.select("customer_id")
        .distinct()
        .join(email_counts, "customer_id", "left")
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("group_id"),
            "first_held",
        )
    )
    groups = accounts.groupBy("group_id").agg(
        F.count("*").alias("accounts"), sum_or_zero("first_held").alias("emails")
    )
    return lookup_join(accounts, groups, ["group_id"]).select(
        "customer_id", "group_id", "accounts", "emails"
    )
