"""Tests for warehouse tables, Kafka topics and scratch directories."""

from __future__ import annotations

import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, current_timestamp, lit

from skyledger import Warehouse
from skyledger.operators.together import run_concurrently
from skyledger.schemas import DIM_AIRLINES, ENVELOPE_COLUMNS, TableSpec
from skyledger.sources import files
from skyledger.sources import table as tables
from skyledger.sources.table import ConcurrentWriteError, batch_load_name
from skyledger.sources.topic import from_kafka_records, to_kafka_records
from skyledger.sources.upsert import UpsertTable
from tests.builders import make_df, messages, table, values

NOTES = TableSpec(
    "notes",
    {"key": "bigint", "text": "varchar(5)"},
    key="key",
    lineage={"origin": "int"},
)


def notes(spark, *texts):
    return make_df(spark, "text string", [(text,) for text in texts])


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(NOTES)
    assert df.dtypes[:3] == [("key", "bigint"), ("text", "string"), ("origin", "int")]
    assert df.count() == 0


def test_append_is_idempotent_and_assigns_increasing_keys(spark, warehouse):
    notes_table = warehouse.table(NOTES)
    loads = [("z", "ab"), ("z", "ab"), ("e", ""), ("a", "c")]
    counts = [
        notes_table.append(notes(spark, *texts), load_name)
        for load_name, texts in loads
    ]
    assert counts == [2, 0, 0, 1]
    assert notes_table.loads() == {"z": 1, "a": 2}
    sorted_rows = values(notes_table.read(), "key", "text", "load_name")
    assert [row[1:] for row in sorted_rows] == [("a", "z"), ("b", "z"), ("c", "a")]


def test_table_is_readable_as_plain_parquet(spark, warehouse):
    notes_table = warehouse.table(NOTES)
    notes_table.append(notes(spark, "a"), "first")
    assert duckdb.sql(
        f"SELECT text FROM '{notes_table.data_folders()[0]}/*.parquet'"
    ).fetchall() == [("a",)]


def test_failed_load_leaves_no_data_files_and_can_be_retried(spark, warehouse):
    notes_table = warehouse.table(NOTES)
    failing_df = spark.range(100, numPartitions=1).filter(
        assert_true(col("id") < 99, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        notes_table.append(failing_df, "load")
    assert not list(Path(notes_table.folder.uri).rglob("*.parquet"))
    assert notes_table.append(notes(spark, "a"), "load") == 1


def test_concurrent_writes_in_one_application_are_serialized(spark, warehouse):
    def insert():
        return warehouse.table(NOTES).insert_missing(
            notes(spark, "a", "b", None), ["text"]
        )

    assert sorted(run_concurrently(spark, insert, insert, insert)) == [1, 1, 3]
    assert len(set(values(warehouse.read(NOTES), "key"))) == 5


def test_rewrite_fails_on_concurrent_append_from_another_application(spark, warehouse):
    notes_table = warehouse.table(NOTES)
    notes_table.append(notes(spark, "a"))
    other_writer = Warehouse(spark, f"file:{warehouse.folder.uri}").table(NOTES)

    def append_during_rewrite(df):
        other_writer.append(notes(spark, "b"))
        return df

    with pytest.raises(ConcurrentWriteError):
        notes_table.rewrite(append_during_rewrite)
    assert values(notes_table.read(), "text") == ["a", "b"]


def test_rewrite_preserves_load_names_key_high_water_mark_and_reader_snapshots(
    spark, warehouse
):
    notes_table = warehouse.table(NOTES)
    notes_table.append(notes(spark, "a", "b"), "first", key_order=["text"])
    snapshot_df = notes_table.read()
    notes_table.rewrite(lambda df: df.filter("text = 'a'"))
    assert notes_table.append(notes(spark, "a", "b"), "first") == 0
    notes_table.append(notes(spark, "c").coalesce(1))
    assert values(notes_table.read(), "key", "text") == [(1, "a"), (3, "c")]
    assert values(snapshot_df, "text") == ["a", "b"]


def test_compaction_bounds_folder_and_load_name_counts_across_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SMALL_FOLDERS", 6)
    notes_table = warehouse.table(NOTES)
    notes_table.append(
        spark.range(50_000).selectExpr("md5(string(id)) AS text"), "bulk"
    )
    (bulk_folder,) = notes_table.data_folders()
    for batch_id in range(30):
        assert (
            notes_table.append(
                notes(spark, f"{batch_id:02d}"), batch_load_name("stream", batch_id)
            )
            == 1
        )
        assert (
            notes_table.append(
                notes(spark, "again"), batch_load_name("stream", batch_id)
            )
            == 0
        )
        assert len(notes_table.data_folders()) <= 6 and len(notes_table.loads()) <= 8
    assert bulk_folder in notes_table.data_folders()

    for folder in notes_table.superseded_folders():
        shutil.rmtree(folder)
    assert notes_table.append(notes(spark, "again"), "bulk") == 0
    assert notes_table.read_loaded("bulk").count() == 50_000
    streamed_rows = values(
        notes_table.read().filter("load_no > 1"), "key", "text", "load_no"
    )
    assert [row[1:] for row in streamed_rows] == [
        (f"{batch_id:02d}", batch_id + 2) for batch_id in range(30)
    ]


def test_read_loaded_scans_only_requested_load_folder(spark, warehouse):
    notes_table = warehouse.table(NOTES)
    for load_name in ("one", "two"):
        notes_table.append(notes(spark, load_name), load_name)
    assert all("-two/" in path for path in notes_table.read_loaded("two").inputFiles())


def test_append_rejects_path_traversal_in_load_name(spark, warehouse):
    with pytest.raises(ValueError, match="load name"):
        warehouse.table(NOTES).append(notes(spark, "a"), "../elsewhere")


def test_shallow_clone_reads_source_without_modifying_it(spark, tmp_path):
    source_dir = tmp_path / "dump, first"
    clone_dir = str(tmp_path / "clone, first")
    table(spark, DIM_AIRLINES, [{"iata_code": "QA"}], first_key=70).write.parquet(
        str(source_dir / "dim_airlines.parquet")
    )
    original_paths = sorted(source_dir.rglob("*"))
    clone = Warehouse.clone(spark, clone_dir, str(source_dir), [DIM_AIRLINES])
    clone.table(DIM_AIRLINES).insert_missing(
        make_df(spark, "iata_code string", [("QA",), ("QB",)]), ["iata_code"]
    )

    existing_row, inserted_row = values(
        Warehouse(spark, clone_dir).read(DIM_AIRLINES), "airline_key", "iata_code"
    )
    assert existing_row == (70, "QA") and inserted_row[1] == "QB"
    assert sorted(source_dir.rglob("*")) == original_paths


def test_upserts_update_only_incoming_keys_and_survive_compaction(spark, warehouse):
    totals_table = UpsertTable(
        warehouse.table(TableSpec("totals", {"name": "string", "n": "bigint"})),
        ["name"],
        2,
    )

    def merge(load_name, *rows):
        return totals_table.merge(
            make_df(spark, "name string, n bigint", rows),
            [F.sum("n").alias("n")],
            load_name,
        )

    assert [merge("one", ("a", 1), ("a", 2), ("b", 5)), merge("two", ("a", 4))] == [
        2,
        1,
    ]
    assert totals_table.table.read().count() == 2
    assert [merge("two", ("a", 4)), merge("three", ("b", 1))] == [0, 1]
    assert values(totals_table.read()) == [("a", 7), ("b", 6)]


def test_envelopes_round_trip_through_kafka_records(spark):
    messages_df = messages(spark, {"station": "Genève"}, {})
    kafka_metadata = {
        "offset": lit(5).cast("bigint"),
        "partition": lit(1),
        "timestamp": current_timestamp(),
    }
    records_df = to_kafka_records(messages_df).withColumns(kafka_metadata)
    assert values(from_kafka_records(records_df), *ENVELOPE_COLUMNS) == values(
        messages_df, *ENVELOPE_COLUMNS
    )
    headerless_df = records_df.withColumn("headers", F.slice("headers", 1, 0))
    assert set(values(from_kafka_records(headerless_df), "msg_id")) == {(5 << 16) + 1}


def test_scratch_dir_is_created_under_shared_checkpoint_dir(spark):
    scratch_uri = files.create_scratch_dir(spark, "test").uri
    assert scratch_uri.startswith(
        spark.conf.get(files.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(files, "CHECKPOINT_SETTING", "spark.skyledger.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        files.create_scratch_dir(spark, "test")
