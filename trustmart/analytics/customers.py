"""Customer rankings built from the lifetime value mart, without a single-partition sort of all customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match
from trustmart.functions.money import MONEY_TYPE, ratio
from trustmart.operators.dedupe import top_n_per_key
from trustmart.operators.ordered import running_totals
from trustmart.session import materialize

SCORE_GROUPS = 5


def _revenue_desc_order() -> list[Column]:
    return [F.desc("lifetime_revenue_usd"), F.asc("customer_id")]


def best_customers(lifetime_value: DataFrame, count: int) -> DataFrame:
    """Return each country's top ``count`` customers by lifetime revenue, with their share of the country total."""
    with_revenue_df = lifetime_value.filter(F.isnotnull("lifetime_revenue_usd"))
    totals = with_revenue_df.groupBy("country").agg(
        F.sum(F.col("lifetime_revenue_usd").cast(MONEY_TYPE)).alias("country_usd")
    )
    return (
        top_n_per_key(
            with_revenue_df, ["country"], _revenue_desc_order(), count, "position"
        )
        .join(totals, "country")
        .select(
            "country",
            "position",
            "customer_id",
            "email",
            "total_orders",
            "lifetime_revenue_usd",
            "days_since_last_order",
            ratio("lifetime_revenue_usd", "country_usd").alias("country_share"),
        )
    )


def rfm_scores(lifetime_value: DataFrame) -> DataFrame:
    """Compute exact recency, frequency and monetary (RFM) scores from 1 to 5. Ties get the same score.

    Score thresholds are derived from each measure's histogram. There are at most fifteen, so they are
    collected to the driver and applied as literals to avoid a join.
    """
    measures = ["days_since_last_order", "total_orders", "lifetime_revenue_usd"]
    buyers = materialize(lifetime_value.select("customer_id", *measures))
    metrics = {
        "recency_score": -F.col("days_since_last_order"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.coalesce("lifetime_revenue_usd", F.lit(0)),
    }
    metrics = {name: metric.cast(MONEY_TYPE) for name, metric in metrics.items()}
    unpivoted_df = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    histogram = unpivoted_df.groupBy("measure", "merit").count()
    thresholds = (
        running_totals(
            histogram, ["merit"], {"reached": F.col("count")}, within=["measure"]
        )
        .groupBy(
            "measure",
            F.expr(f"1 + {SCORE_GROUPS} * (reached - count) DIV reached_overall").alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    thresholds_desc = sorted(thresholds, key=lambda row: -row.score)
    return buyers.withColumns(
        {
            name: first_match(
                [
                    (metric >= t.merit, t.score)
                    for t in thresholds_desc
                    if t.measure == name
                ],
                otherwise=1,
            )
            for name, metric in metrics.items()
        }
    )


def revenue_concentration(lifetime_value: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, highest first, and compute cumulative revenue and customer shares."""
    buyers = lifetime_value.filter("lifetime_revenue_usd > 0").select(
        "customer_id", "lifetime_revenue_usd"
    )
    totals = {
        "position": F.lit(1),
        "cumulative_revenue_usd": F.col("lifetime_revenue_usd").cast(MONEY_TYPE),
    }
    return running_totals(buyers, _revenue_desc_order(), totals).select(
        *buyers.columns,
        *totals,
        ratio("cumulative_revenue_usd", "cumulative_revenue_usd_overall").alias(
            "revenue_share"
        ),
        ratio("position", "position_overall").alias("customer_share"),
    )
