import csv
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from patronage.plans import (
    common_sql,
    loading,
    retention,
    runs,
    segmentation,
)
from patronage.plans.common import get_raw_lines
from patronage.plans.progress import run_stages
from patronage.schemas import INT, MONEY, RETENTION_SCHEMA, STORED_TABLES, TEXT, table
from patronage.scratch import new_run_dir
from patronage.session import create_small_dataframe
from patronage.sources.batches import BatchTable, KeyedTable
from patronage.sources.database import DatabaseStore
from patronage.sources.stores import confirm_row_count
from patronage.sources.workspace import Workspace
from tests.shop import EDGE_CASE_IDS, write_input_tables, make_input_df, make_line
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    rows,
    settings,
)

KEY_VALUE_SCHEMA = table(key=TEXT, value=INT)


def read_csv_rows(export_dir: Path) -> list[dict]:
    """Read an export with the standard library CSV reader, in file name order."""
    records = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def make_stub_cluster_session(conf_value: str | None):
    """Return a minimal cluster session stub and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = SimpleNamespace(get=lambda key, default: conf_value, getAll={})
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_and_uses_shared_checkpoint_dir():
    session, checkpoint_dirs = make_stub_cluster_session("hdfs:///shared/")
    assert new_run_dir(session).startswith("hdfs:///shared/run_")
    assert checkpoint_dirs == ["hdfs:///shared/"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_dir(make_stub_cluster_session(None)[0])


def test_cluster_requires_jdbc_url():
    with pytest.raises(RuntimeError, match="spark.patronage.jdbc.url"):
        DatabaseStore(make_stub_cluster_session(None)[0])


def test_rejects_glob_pattern_in_target_path(spark, tmp_path):
    with pytest.raises(ValueError, match="glob pattern"):
        Workspace(spark, str(tmp_path / "run[1]"))


def test_does_not_overwrite_unmanaged_directories(spark, odd_source, tmp_path):
    user_file = tmp_path / "tables" / "rejected_rows" / "notes.txt"
    user_file.parent.mkdir(parents=True)
    user_file.touch()
    with pytest.raises(FileExistsError, match="already has tables"):
        loading.load_rejects(spark, odd_source, str(tmp_path))
    assert user_file.exists()


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_transactions is missing"):
        get_raw_lines(spark, str(tmp_path))


def test_table_read_fails_without_success_marker(spark, tmp_path):
    tables = Workspace(spark, str(tmp_path)).tables
    tables.replace("lines", spark.range(3))
    (tmp_path / "tables" / "lines" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        tables.read("lines")


def test_row_count_check_fails_on_missing_rows(spark):
    with pytest.raises(RuntimeError, match="holds 2 rows after 3"):
        confirm_row_count("lines", spark.range(2), 3)


def test_create_schema_recreates_populated_tables(spark, odd_source, tmp_path):
    target = str(tmp_path / "shop's")
    first_result = rows(loading.create_schema(spark, odd_source, target, "shop"))
    retention.cohort_retention(
        spark, odd_source, Workspace(spark, target, Workspace(spark).catalog("shop"))
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM shop.cohort_retention"),
        common_sql.RETENTION_CELLS,
        odd_source,
    )
    lines_df = get_raw_lines(spark, odd_source)
    expected = [
        (name, position, field.name, field.dataType.simpleString(), count)
        for (name, (schema, _)), count in zip(
            STORED_TABLES.items(), (lines_df.count(), 0, 0, 0), strict=True
        )
        for position, field in enumerate(schema, 1)
    ]
    assert (
        rows(loading.create_schema(spark, odd_source, target, "shop"))
        == first_result
        == sorted(expected)
    )
    assert all(
        spark.catalog.getTable(f"shop.{name}").description for name in STORED_TABLES
    )
    assert_rows_equal(spark.table("shop.raw_transactions"), lines_df)


def test_reads_and_recreates_tables_missing_from_catalog(spark, odd_source, tmp_path):
    catalog = Workspace(spark, os.path.relpath(tmp_path)).catalog()
    lines_df = get_raw_lines(spark, odd_source)
    drop_table_sql = f"DROP TABLE {catalog.qualified('raw_transactions')}"
    catalog.replace("raw_transactions", lines_df)
    assert list(tmp_path.glob("catalog/*/raw_transactions/*.parquet"))
    spark.sql(drop_table_sql)
    assert_rows_equal(catalog.read("raw_transactions"), lines_df)
    spark.sql(drop_table_sql)
    catalog.recreate()
    assert catalog.read("raw_transactions").isEmpty()


def test_jdbc_write_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, name, mode, options):
        original_jdbc(writer, url, name, mode, options)
        if not attempts:
            original_jdbc(writer, url, name, "append", options)
        attempts.append(name)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    retention_df = create_small_dataframe(
        spark, [("2011-01", 0, 5, Decimal(100))], RETENTION_SCHEMA
    )
    assert_rows_equal(
        DatabaseStore(spark).replace("cohort_retention", retention_df), retention_df
    )
    assert len(attempts) == 2


def test_pipeline_writes_same_tables_to_database_and_file_stores(spark, odd_source):
    file_workspace = Workspace(spark)
    db_workspace = Workspace(spark, tables=DatabaseStore(spark))
    for workspace in (file_workspace, db_workspace):
        run_stages(workspace, runs.build_stages(workspace, odd_source)[:4])
    for name in STORED_TABLES:
        assert_rows_equal(
            db_workspace.tables.read(name), file_workspace.tables.read(name)
        )
    assert db_workspace.tables.read("raw_transactions").rdd.getNumPartitions() > 1


def test_outlier_date_does_not_skew_jdbc_partitions(spark):
    lines = [
        make_line(day=datetime(2011, 1, 1) + timedelta(hours=10 * i))
        for i in range(800)
    ]
    database = DatabaseStore(spark)
    stored_df = database.replace(
        "raw_transactions",
        make_input_df(
            spark, [*lines, make_line(day="1900-01-01"), make_line(day=None)]
        ),
    )
    partition_sizes = [
        count for _, count in rows(stored_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 802
        and max(partition_sizes) < 110
    )
    assert database.has("raw_transactions") and not database.has("never_stored")


def test_csv_export_round_trips_special_characters_and_large_amounts(spark, tmp_path):
    exports = Workspace(spark, str(tmp_path)).exports
    schema = table(name=TEXT, amount=MONEY)
    records = [
        (name, Decimal("123456789012345.60"))
        for name in sorted([*EDGE_CASE_IDS, "a\nb", "a\rb", "\ta"])
    ]
    exports.replace(
        "names",
        create_small_dataframe(spark, [*records, (None, None)], schema),
        ["name"],
    )
    csv_rows = [
        tuple(row.values()) for row in read_csv_rows(tmp_path / "exports" / "names")
    ]
    assert csv_rows == [("", ""), *[(name, str(amount)) for name, amount in records]]
    assert rows(exports.read("names", schema)) == [(None, None), *records]
    total = sum(amount for _, amount in records)
    assert rows(exports.receipt("names", "amount")) == [
        ("names", "name,amount", len(records) + 1, total)
    ]


def test_exports_members_per_segment_by_descending_spend(spark, odd_source, tmp_path):
    with settings(spark, NO_BROADCAST_SETTINGS):
        ranked = rows(segmentation.ranked_customers(spark, odd_source, str(tmp_path)))
    for segment in {row[1] for row in ranked}:
        members = sorted(
            (row for row in ranked if row[1] == segment), key=lambda row: -row[3]
        )
        csv_rows = read_csv_rows(
            tmp_path / f"exports/segment_members/segment={segment}"
        )
        assert [row["customer_id"] for row in csv_rows] == [row[0] for row in members]


def test_batch_table_overwrites_retried_batches_and_ignores_incomplete_ones(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert (rows(batch_table.read()), batch_table.next_batch()) == ([], 0)
    for batch_id, value in ((0, 1), (1, 2), (1, 3), (2, 4)):
        batch_table.write(
            create_small_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA), batch_id
        )
    (tmp_path / "batch-00000002" / "_SUCCESS").unlink()
    assert (rows(batch_table.read()), batch_table.next_batch()) == (
        [("a", 1), ("a", 3)],
        2,
    )
    assert rows(batch_table.read_latest(before=1)) == [("a", 1)]


def test_keyed_table_upserts_match_dict_across_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("patronage.sources.batches.COMPACT_EVERY", 3)
    keyed_table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]),
        {},
    )
    batches = [
        {"a": 1, None: 2, "x": None},
        {"a": 3, "b": 4},
        {"a": None, None: 5},
        {"b": None, "c": 6},
        {"a": 7},
    ]
    for batch_id, changes in enumerate([*batches, {}, {}]):
        previous_state = expected
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value is not None
        }
        changes_df = create_small_dataframe(
            spark, list(changes.items()), KEY_VALUE_SCHEMA
        ).withColumn("removed", F.isnull("value"))
        for _ in range(2):
            keyed_table.upsert(changes_df, batch_id)
        assert_rows_equal(
            keyed_table.read(),
            create_small_dataframe(spark, list(expected.items()), KEY_VALUE_SCHEMA),
        )
        assert dict(rows(keyed_table.read(before=batch_id))) == previous_state
    monkeypatch.setattr(
        BatchTable, "batches", lambda *_: pytest.fail("every batch folder was listed")
    )
    assert dict(rows(keyed_table.read())) == expected
