"""Test streaming jobs on small handwritten inputs, including recovery from a mid-batch failure."""

import os
import uuid
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import account, make_input_df, order, rows
from trustmart.history.snapshots import CustomerSnapshot
from trustmart.streaming import alerts, ingest, upserts
from trustmart.streaming.landing import LandingZone, await_all


@pytest.fixture
def landing(tmp_path):
    return LandingZone(str(tmp_path / "landing"))


@pytest.fixture
def land(spark, landing):
    def write_landing_file(records: list[tuple], table: str = "raw_orders") -> None:
        make_input_df(spark, table, records).coalesce(1).write.parquet(
            f"{landing.folder}/{uuid.uuid4().hex}"
        )

    return write_landing_file


def test_each_event_is_cleaned_or_quarantined_exactly_once(
    spark, warehouse, landing, land
):
    for events in (
        [order(currency=" eur"), order(quantity=" 0")],
        [order(currency=" eur")],
        [],
    ):
        land(events)
        await_all(ingest.ingest_orders(landing, warehouse))
    assert rows(ingest.build_ingest_report(warehouse), "outcome", "row_count") == [
        ("accepted", 2),
        ("bad_quantity", 1),
    ]
    assert (
        rows(spark.read.parquet(warehouse.path("staging", "order_events")), "currency")
        == [("EUR",)] * 2
    )
    assert rows(spark.read.parquet(warehouse.path("quarantine", "order_events"))) == [
        (*order(quantity=" 0"), "bad_quantity")
    ]


def test_history_keeps_versions_opened_and_closed_in_same_batch(
    warehouse, landing, land
):
    snapshots = [
        (*account(country=c, updated=f"2024-0{n}-01 00:00:00"), date(2024, n, 28))
        for n, c in enumerate("ABC", 1)
    ]
    for batch in (snapshots[:1], snapshots[1:], snapshots[1:2]):
        land(batch, "customer_extracts")
        upserts.upsert_customer_history(landing, warehouse).awaitTermination()
    assert rows(CustomerSnapshot(warehouse).read(), "country", "valid_to") == [
        ("A", datetime(2024, 2, 1)),
        ("B", datetime(2024, 3, 1)),
        ("C", None),
    ]


def test_volume_alerts_count_on_time_lines_once_after_batch_replay(
    warehouse, landing, land, monkeypatch
):
    def make_sale(
        line_id: str, order_day: int, delivery_day: int, year: int = 2024
    ) -> tuple:
        return order(
            line_id, at=f"{year}-03-{order_day}", delivered=date(2024, 3, delivery_day)
        )

    original_count_in = alerts._count_in

    def update_counts_then_fail(*args) -> None:
        original_count_in(*args)
        raise InterruptedError("stopped by the test")

    land([make_sale("A", 1, 1), make_sale("ahead", 1, 1, year=2030)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(alerts, "_count_in", update_counts_then_fail)
        alerts.monitor_order_volume(landing, warehouse).awaitTermination()
    for events in (
        [make_sale("A", 1, 3), make_sale("B", 1, 3)],
        [make_sale("late", 1, 4), make_sale("C", 3, 4)],
    ):
        land(events)
        alerts.monitor_order_volume(landing, warehouse).awaitTermination()
    assert rows(alerts.get_volume_status_table(warehouse).read()) == [
        (date(2024, 3, 1), 2, None, None, "FAIL"),
        (date(2024, 3, 2), 0, 2.0, 0.0, "FAIL"),
        (date(2024, 3, 3), 1, 2.0, 0.5, "PASS"),
    ]


def test_volume_alerts_count_file_arriving_weeks_out_of_order(warehouse, landing, land):
    for day in (25, 5, 5):
        land([order(f"L{day}", at=f"2024-03-{day}", delivered=date(2024, 3, day))])
        alerts.monitor_order_volume(landing, warehouse).awaitTermination()
    assert [
        line_count
        for _, line_count, *_ in rows(alerts.get_volume_status_table(warehouse).read())
    ] == [1, *[0] * 19, 1]


def test_batches_run_with_adaptive_execution(spark, warehouse, landing, land):
    aqe_settings = []
    land([order()])

    def record_aqe_setting(batch_df, _batch_name) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    landing.follow(
        landing.read(spark, "raw_orders"), warehouse, "probe", record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]
