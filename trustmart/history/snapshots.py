"""Persisted SCD Type 2 customer history tables.

Open and closed versions are stored in separate partitions. Each run reads and overwrites only the open
partition and appends newly closed versions, so its cost does not grow as history accumulates.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of
from trustmart.models.staging import stg_customers, stg_customers_in_place
from trustmart.operators.series import distinct_days
from trustmart.operators.versions import (
    possible_versions,
    scd2_by_content,
    scd2_snapshot,
)
from trustmart.session import scratch_table
from trustmart.sources.warehouse import Warehouse

_OPEN = "open"


class _StoredHistory:
    def __init__(self, warehouse: Warehouse, name: str):
        partition_expr = F.when(F.isnull("valid_to"), _OPEN).otherwise("closed")
        self.table = warehouse.table("snapshots", name, partition_by=partition_expr)

    def read(self) -> DataFrame:
        return self.table.read()

    def _applied_days(self) -> list[str]:
        return self.table.version().notes.get("dumps", [])

    def _pending_days(self, extracts: DataFrame) -> list[date]:
        applied_days = self._applied_days()
        return [
            day
            for day in distinct_days(extracts, "extract_date")
            if day.isoformat() not in applied_days
        ]

    def _store(
        self, versions: DataFrame, days: Sequence[date], batch: str | None = None
    ) -> None:
        self.table.replace(
            versions,
            [_OPEN],
            batch,
            notes={"dumps": [*self._applied_days(), *map(str, days)]},
        )

    def _open_versions(self) -> DataFrame | None:
        return self.table.read([_OPEN]) if self.table.exists() else None


class CustomerSnapshot(_StoredHistory):
    """SCD Type 2 history that detects changes using the CRM's ``updated_at`` timestamp."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "customers_snapshot")

    def apply(self, customers: DataFrame, batch: str | None = None) -> None:
        """Merge one staged extract. This operation is idempotent."""
        self._store(
            scd2_snapshot(
                self._open_versions(), customers, "customer_id", "updated_at"
            ),
            [],
            batch,
        )

    def apply_dumps(
        self, extracts: DataFrame, batch: str | None = None, days: Sequence[date] = ()
    ) -> None:
        """Stage full raw extracts and merge them in ``extract_date`` order in a single commit."""
        staged = stg_customers_in_place(extracts, within=["extract_date"])
        if len(days) > 1:
            staged = possible_versions(
                staged, "customer_id", "updated_at", "extract_date"
            )
        versions = scd2_snapshot(
            self._open_versions(),
            staged,
            "customer_id",
            "updated_at",
            run="extract_date",
        )
        self._store(versions, days, batch)

    def take_new(self, extracts: DataFrame) -> None:
        """Merge unprocessed extracts and record their dates as applied."""
        if pending_days := self._pending_days(extracts):
            self.apply_dumps(
                extracts.filter(F.col("extract_date").isin(*map(day_of, pending_days))),
                days=pending_days,
            )


class ContentSnapshot(_StoredHistory):
    """SCD Type 2 history that detects changes by comparing tracked columns and closes deleted accounts."""

    def __init__(
        self,
        warehouse: Warehouse,
        tracked_columns: Sequence[str] = ("email", "country"),
    ):
        super().__init__(warehouse, "customers_by_content")
        self._tracked = tracked_columns

    def pending(self, extracts: DataFrame) -> Iterator[tuple[date, DataFrame]]:
        """Yield the date and staged customers of each unprocessed extract, in date order."""
        if pending_days := self._pending_days(extracts):
            recent_extracts = extracts.filter(
                F.col("extract_date") >= day_of(pending_days[0])
            )
            staged = scratch_table(
                stg_customers(
                    recent_extracts, within=["extract_date"]
                ).sortWithinPartitions("extract_date")
            )
            for day in pending_days:
                yield day, staged.filter(F.col("extract_date") == day_of(day)).drop(
                    "extract_date"
                )

    def apply(self, customers: DataFrame, run_date: date) -> None:
        """Merge one day's staged extract. Dates must arrive in order; already applied dates are skipped."""
        day = run_date.isoformat()
        applied_days = self._applied_days()
        if day in applied_days:
            return
        if day < max(applied_days, default=day):
            raise ValueError(
                f"The dump of {day} is older than the history, which is at {max(applied_days)}."
            )
        versions = scd2_by_content(
            self._open_versions(), customers, "customer_id", self._tracked, run_date
        )
        self._store(versions, [run_date])


def rebuild_history(
    previous_extracts: DataFrame, current_extract: DataFrame
) -> DataFrame:
    """Rebuild the history in one pass, equivalent to applying each previous extract and then the current one."""
    extracts = previous_extracts.unionByName(
        current_extract.withColumn("extract_date", day_of(date.max))
    )
    staged = stg_customers(extracts, within=["extract_date"])
    return scd2_snapshot(None, staged, "customer_id", "updated_at", run="extract_date")
