"""Generate dirty extracts by injecting defects into staged tables, to test cleaning and checks at scale.

The affected rows depend only on the row key and the seed. Each extract is written to the path a build
reads from, alongside a manifest of the injected defects.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match
from trustmart.functions.money import MONEY_TYPE
from trustmart.functions.sketches import uniform_draw
from trustmart.functions.text import capitalized
from trustmart.policy import UNCATEGORIZED
from trustmart.session import scratch_table
from trustmart.sources.extracts import extract_path, write_extract
from trustmart.sources.files import Folder
from trustmart.sources.inputs import EXTRACT_FIELDS, ORDER_FIELDS


@dataclass(frozen=True)
class DefectRates:
    """Fraction of rows that get each defect. Unaffected rows use capitalized text and ISO timestamps."""

    duplicate_line: float = 0.015
    negative_quantity: float = 0.01
    missing_customer: float = 0.005
    upper_case: float = 0.5
    lower_case: float = 0.3
    us_time: float = 0.2
    date_only: float = 0.08
    unreadable_time: float = 0.02
    duplicate_account: float = 0.02
    missing_email: float = 0.08
    duplicate_product: float = 0.03
    missing_category: float = 0.05
    formatted_price: float = 0.15


def _weighted_choice(
    draw: Column, probabilities: dict[str, float], default: str
) -> Column:
    thresholds = zip(accumulate(probabilities.values()), probabilities, strict=True)
    return first_match(
        [(draw < threshold, name) for threshold, name in thresholds], default
    )


def _randomize_case(column: str) -> Column:
    case = F.col(f"{column}_case")
    return (
        F.when(case == "upper", F.upper(column))
        .when(case == "lower", F.lower(column))
        .otherwise(capitalized(column))
    )


def _format_timestamp() -> Column:
    iso = F.col("created_at").cast("string")
    fmt = F.col("time_layout")
    return (
        F.when(fmt == "iso", iso)
        .when(
            fmt == "us",
            F.regexp_replace(iso, r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$2/$3/$1 $4"),
        )
        .when(fmt == "date_only", F.substring_index(iso, " ", 1))
        .otherwise("clock fault")
    )


def _format_price(price: Column) -> Column:
    return price.cast(MONEY_TYPE).cast("string")


@dataclass(frozen=True)
class DefectInjector:
    """Writes dirty extracts to ``output_dir``. Each method returns the rows written; duplicates have ``copy_no`` 2."""

    output_dir: str
    seed: int
    rates: DefectRates = DefectRates()

    def orders(self, lines: DataFrame) -> DataFrame:
        """Inject duplicate lines, negative quantities, null customer IDs, and mixed casing and timestamp formats.

        Lines with a null ``order_line_id`` are dropped.
        """
        rates = self.rates
        draw = partial(uniform_draw, "order_line_id", self.seed)
        case_rates = {"upper": rates.upper_case, "lower": rates.lower_case}
        format_rates = {
            "us": rates.us_time,
            "date_only": rates.date_only,
            "unreadable": rates.unreadable_time,
        }
        control_columns = {
            "is_duplicated": draw("duplicate") < rates.duplicate_line,
            "is_negated": draw("quantity") < rates.negative_quantity,
            "loses_customer": F.isnotnull("customer_id")
            & (draw("customer") < rates.missing_customer),
            "currency_case": _weighted_choice(
                draw("currency"), case_rates, "capitalized"
            ),
            "status_case": _weighted_choice(draw("status"), case_rates, "capitalized"),
            "time_layout": _weighted_choice(draw("time"), format_rates, "iso"),
        }
        dirty_columns = {
            "customer_id": F.when(~F.col("loses_customer"), F.col("customer_id")),
            "quantity": F.when(F.col("is_negated"), -F.col("quantity")).otherwise(
                F.col("quantity")
            ),
            "unit_price": _format_price(F.col("unit_price")),
            "currency": _randomize_case("currency"),
            "status": _randomize_case("status"),
            "created_at": _format_timestamp(),
        }
        defects = {
            "negative_quantities": F.col("is_negated"),
            "removed_customers": F.col("loses_customer"),
        }
        defects |= {
            f"{fmt}_times": F.col("time_layout") == fmt
            for fmt in ("iso", *format_rates)
        }
        defects |= {
            f"{case}_{name}": F.isnotnull(name) & (F.col(f"{name}_case") == case)
            for name in ("currency", "status")
            for case in (*case_rates, "capitalized")
        }
        keyed_df = lines.filter(F.isnotnull("order_line_id")).select(*ORDER_FIELDS)
        return self._write(
            "raw_orders",
            keyed_df.withColumns(control_columns).withColumns(dirty_columns),
            defects,
            in_copy={},
        )

    def customers(self, accounts: DataFrame) -> DataFrame:
        """Null out some emails, and duplicate some accounts that still have one with a signup 1-10 months later."""
        rates = self.rates
        draw = partial(uniform_draw, "customer_id", self.seed)
        dirty_df = (
            accounts.withColumn(
                "loses_email",
                F.isnotnull("email") & (draw("email") < rates.missing_email),
            )
            .withColumn("email", F.when(~F.col("loses_email"), F.col("email")))
            .withColumn(
                "is_duplicated",
                F.isnotnull("email") & (draw("duplicate") < rates.duplicate_account),
            )
        )
        duplicate_signup_date = F.date_add(
            "signup_date", (30 + 270 * draw("delay")).cast("int")
        )
        duplicate_overrides = {
            "customer_id": F.concat("customer_id", F.lit(f"-again-{self.seed}")),
            "signup_date": duplicate_signup_date,
            "updated_at": duplicate_signup_date.cast("timestamp_ntz"),
        }
        return self._write(
            "raw_customers",
            dirty_df,
            {"removed_emails": F.col("loses_email")},
            duplicate_overrides,
        )

    def products(self, products: DataFrame) -> DataFrame:
        """Inject null categories, prices formatted as ``$1,234.50``, and duplicates whose price differs by up to 10%."""
        rates = self.rates
        draw = partial(uniform_draw, "product_id", self.seed)
        price = F.col("unit_price_usd")
        category = F.nullif("category", F.lit(UNCATEGORIZED))
        control_columns = {
            "is_duplicated": draw("duplicate") < rates.duplicate_product,
            "loses_category": category.isNotNull()
            & (draw("category") < rates.missing_category),
            "is_formatted": price.isNotNull() & (draw("price") < rates.formatted_price),
        }
        formatted_price = F.concat(
            F.lit("$"), F.format_number(price.cast(MONEY_TYPE), 2)
        )
        dirty_columns = {
            "category": F.when(~F.col("loses_category"), category),
            "unit_price_raw": F.when(F.col("is_formatted"), formatted_price).otherwise(
                _format_price(price)
            ),
        }
        defects = {
            "removed_categories": F.col("loses_category"),
            "formatted_prices": F.col("is_formatted"),
        }
        duplicate_overrides = {
            "unit_price_raw": _format_price(price * (0.9 + 0.2 * draw("drift")))
        }
        return self._write(
            "raw_products",
            products.withColumns(control_columns).withColumns(dirty_columns),
            defects,
            duplicate_overrides,
        )

    def _write(
        self,
        table: str,
        dirty_df: DataFrame,
        defects: Mapping[str, Column],
        in_copy: Mapping[str, Column],
    ) -> DataFrame:
        """Write the extract and its defect counts, repeating ``is_duplicated`` rows with the ``in_copy`` overrides."""
        originals_df = scratch_table(dirty_df)
        key, *non_key_columns = columns = EXTRACT_FIELDS[table]
        extract_df = (
            originals_df.withColumn("copy_no", F.lit(1))
            .unionByName(
                originals_df.filter("is_duplicated").withColumns(
                    {**in_copy, "copy_no": F.lit(2)}
                )
            )
            .select(
                key,
                "copy_no",
                *[F.col(name).cast("string") for name in non_key_columns],
            )
        )
        write_extract(extract_df.select(*columns), extract_path(self.output_dir, table))
        counts_df = originals_df.agg(
            F.count("*").alias("originals"),
            F.count_if("is_duplicated").alias("duplicates"),
            *[
                F.count_if(has_defect).alias(name)
                for name, has_defect in defects.items()
            ],
        )
        manifest = {
            "seed": self.seed,
            "rates": asdict(self.rates),
            "injected": counts_df.first().asDict(),
        }
        Folder(dirty_df.sparkSession, self.output_dir).create_json(
            f"{table}_manifest.json", manifest
        )
        return extract_df
