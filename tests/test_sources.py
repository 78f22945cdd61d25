"""Tests for CSV extracts, file ingestion and table storage."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tests.little_shop import DIRTY_TABLES, CLEAN_TABLES, write_extracts
from tests.support import make_input_df, rows
from trustmart.session import materialize, new_workspace_path, create_small_df
from trustmart.sources import deliveries, extracts, tables
from trustmart.sources.files import Folder
from trustmart.sources.inputs import ORDER_FIELDS
from trustmart.sources.tables import MissingTableError

# Synthetic text fragments that exercise CSV edge cases.
CSV_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "é",
    "😀",
    chr(0),
    chr(0xFEFF),
    chr(0x2028),
    "null",
]


def edge_case_records() -> list[tuple]:
    rng = random.Random(2)
    records = [
        tuple("".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4))) for _ in "abc")
        for _ in range(3000)
    ]
    return [*records, ("", "", ""), ("x" * 200_000, '""', " ")] * 2


def expected_loaded_rows(spark, records: list[tuple]) -> list[tuple]:
    return rows(
        create_small_df(spark, records, "a string, b string, c string").replace(
            "", None
        )
    )


def test_extract_round_trip_preserves_values(spark, tmp_path):
    df = create_small_df(spark, edge_case_records(), "a string, b string, c string")
    extracts.write_extract(df, str(tmp_path / "extract"))
    assert rows(
        extracts.read_extract(spark, str(tmp_path / "extract"), df.schema)
    ) == expected_loaded_rows(spark, edge_case_records())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_preserves_values_from_external_csv_writer(spark, tmp_path, line_end, quoting):
    with open(tmp_path / "extract.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            ["abc", *edge_case_records()]
        )
    loaded_df = extracts.read_extract(
        spark, str(tmp_path / "extract.csv"), "a string, b string, c string"
    )
    assert rows(loaded_df) == expected_loaded_rows(spark, edge_case_records())


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a\n1\n", "a,b,c\n1,2,3\n", "1,2\n", "a,b\n1,2,3\n"]
)
def test_rejects_invalid_header_or_record(spark, tmp_path, text):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        extracts.read_extract(
            spark, str(tmp_path / "extract.csv"), "a string, b string"
        ).collect()


@pytest.mark.parametrize("value", ["x", "x\r\ny\r"])
def test_reads_mixed_line_endings_across_and_within_files(spark, tmp_path, value):
    (tmp_path / "one.csv").write_bytes(b"a,b\n1,2\r\n3,4\n")
    (tmp_path / "two.csv").write_bytes(f'a,b\r\n5,"{value}"\r\n'.encode())
    assert rows(extracts.read_extract(spark, str(tmp_path), "a int, b string")) == [
        (1, "2"),
        (3, "4"),
        (5, value),
    ]


@pytest.mark.parametrize(
    "text", ['b,a\n1,"x\ny"\n', 'a,b\n1,"x\ny",3\n', 'a,b\n1,"never closed\n2,3\n']
)
def test_rejects_invalid_header_or_record_in_multiline_csv(spark, tmp_path, text):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(Exception, match="does not fit the schema"):
        extracts.read_extract(
            spark, str(tmp_path / "extract.csv"), "a string, b string"
        ).count()


@pytest.mark.parametrize("value", ["plain", "three\n\nlines"])
def test_large_file_is_split_into_multiple_partitions(
    spark, tmp_path, configure, value
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    records = [(i, value) for i in range(2000)]
    with open(tmp_path / "extract.csv", "w", newline="") as file:
        csv.writer(file).writerows(["ab", *records])
    loaded_df = extracts.read_extract(
        spark, str(tmp_path / "extract.csv"), "a int, b string"
    )
    assert (
        rows(loaded_df) == records
        and len(set(rows(loaded_df.select(F.spark_partition_id())))) > 3
    )


def test_types_are_inferred_unless_overridden(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("quantity,price\n1,10.50\n")
    loaded_df = extracts.read_extract(
        spark, str(tmp_path / "extract.csv"), column_types={"price": "string"}
    )
    assert rows(loaded_df) == [(1, "10.50")]


def test_reload_overwrites_raw_tables(spark, warehouse, tmp_path):
    for name, input_tables in {"first": DIRTY_TABLES, "second": CLEAN_TABLES}.items():
        extracts.load_extracts(
            warehouse, write_extracts(spark, tmp_path / name, input_tables)
        )
    report = rows(extracts.load_report(warehouse))
    assert len(report) == 21 and ("raw_orders", "currency", 2, 0, 6, 3) in report


def delivered(spark, files: dict[str, list[str]]):
    lines = [
        (name, line_number, "orders", text)
        for name in files
        for line_number, text in enumerate(files[name], 1)
    ]
    return make_input_df(spark, "extract_lines", lines * 2)


def test_order_ingestion_is_idempotent_and_quarantines_malformed_records(
    spark, warehouse
):
    # The malformed lines are synthetic.
    header = ",".join(ORDER_FIELDS)
    record = 'L1,"O,""1""",, P1,2,1.50,usd,completed,2024-03-01'
    files = {
        "a": [
            header + "\r",
            record + "\r",
            "",
            record + ",",
            record.replace(",2,", ",2.5,"),
        ],
        "b": [header.replace("status", "state"), record],
    }
    deliveries.ingest_order_files(warehouse, delivered(spark, {"a": files["a"][:2]}))
    for _ in range(2):
        assert rows(
            deliveries.ingest_order_files(warehouse, delivered(spark, files))
        ) == [
            (
                "a",
                2,
                "loaded",
                "L1",
                'O,"1"',
                None,
                " P1",
                2,
                1.5,
                "usd",
                "completed",
                "2024-03-01",
            ),
            ("a", 4, "bad_record", *[None] * 9),
            ("a", 5, "bad_number", *[None] * 9),
            ("b", 2, "bad_header", *[None] * 9),
        ]
    assert ("a", 4, record + ",", "bad_record") in rows(
        warehouse.table("quarantine", "order_records").read()
    )


def test_infers_narrowest_column_types(spark):
    lines = [
        "i,d,day,at,bad,none,price",
        " -1,1,2024-02-29,2024-03-01,2023-02-29, ,5",
        "2,2.5,,2024-03-01 09:00:00,,,6",
        "x",
    ]
    inferred_types = deliveries.infer_column_types(
        delivered(spark, {"a": lines}), {"price": "string"}
    )
    assert [row[-2:] for row in rows(inferred_types)] == [
        (2, "bigint"),
        (2, "double"),
        (1, "date"),
        (2, "timestamp"),
        (1, "string"),
        (0, "string"),
        (2, "string"),
    ]


def test_failed_or_interrupted_write_preserves_previous_version(
    spark, warehouse, stop_at_commit
):
    table = warehouse.table("marts", "numbers")
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="half done"):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("half done"))
                .otherwise(F.col("id"))
                .alias("id")
            )
        )
    stop_at_commit("numbers", 2)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(9))
    assert rows(warehouse.table("marts", "numbers").read()) == [(0,), (1,)]
    assert len(table.unused_folders()) == 2


def test_batch_append_is_idempotent_and_previous_version_is_readable(spark, warehouse):
    for batch_id in ("one", "two", "one", "two"):
        warehouse.table("audit", "log").append(spark.range(1), batch_id)
    table = warehouse.table("audit", "log")
    assert table.read().count() == 2
    assert table.read(before_batch="two").count() == 1
    assert not table.exists(before_batch="one")


def test_batch_history_is_retained_and_small_appends_are_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "RECENT_BATCHES", 2)
    monkeypatch.setattr(tables, "MOST_ADDITIONS", 3)
    for i in [*range(8), *range(8)]:
        warehouse.table("audit", "log").append(spark.range(i, i + 1), f"run {i}")
    table = warehouse.table("audit", "log")
    assert (
        rows(table.read()) == [(i,) for i in range(8)]
        and len(table.version().folders) <= 4
    )
    assert rows(table.read(before_batch="run 1")) == [(0,)]


def test_partitions_in_shared_folder_are_overwritten_independently(spark, warehouse):
    table = warehouse.table("marts", "days", F.col("part"), shared=True)
    schema = "key int, part string"
    table.replace(create_small_df(spark, [(1, "m/1"), (2, "m/2"), (3, "n/1")], schema))
    table.replace(create_small_df(spark, [(4, "m/1"), (5, "m/2")], schema), ["m/1"])
    table.register("shared", "days", ["key"])
    assert (
        rows(table.read(), "key")
        == rows(spark.table("shared.days"))
        == [(2,), (3,), (4,), (5,)]
    )
    assert rows(table.read(["m/1"])) == [(4, "m/1")]
    table.replace(create_small_df(spark, [], schema))
    table.register("shared", "days", ["key"])
    assert spark.table("shared.days").isEmpty()


def test_merge_rewrites_only_specified_partitions(spark, warehouse):
    table = warehouse.table("marts", "parts", partition_by=F.col("part"))
    schema = "key int, part string"
    table.replace(create_small_df(spark, [(1, "a"), (None, "a"), (2, "b")], schema))
    partition_b_files = set(table.read(["b"]).inputFiles())
    table.merge(
        create_small_df(spark, [(None, "b")], schema),
        create_small_df(spark, [(None,)], "key int"),
        ["a"],
    )
    assert rows(table.read()) == [(1, "a"), (2, "b"), (None, "b")]
    assert partition_b_files < set(table.read(["b"]).inputFiles())


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("manifest.json", 1)
    with pytest.raises(FileExistsError):
        folder.create_json("manifest.json", 2)
    assert folder.read_json("manifest.json") == 1


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_workspace_path(spark).startswith(checkpoint_dir)
    assert (
        materialize(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
