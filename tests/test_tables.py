"""Tests for table storage, exports and materialized intermediate results."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from saleslake.operators.incremental import append_new, replace_where, upsert
from saleslake.plans.warehouse.upkeep import compact_and_vacuum
from saleslake.sources import files, scratch
from saleslake.sources.exports import export_csv, export_tables, read_csv
from saleslake.sources.tables import EmptyLoadError, MissingTableError, Table
from tests.comparing import assert_same_rows, read_csv_rows, get_query_plan, sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id string, n int")


@pytest.fixture
def table(lake):
    return lake.table("some table")


def make_failing_df(spark):
    failing_column = (
        when(col("id") == 90, raise_error("broken")).otherwise(1).alias("n")
    )
    return spark.range(0, 100, 1, 4).select(col("id").cast("string"), failing_column)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def list_live_folders(table):
    return [folder for folders in table.live_folders().values() for folder in folders]


def test_missing_table_error_includes_table_name(table):
    assert not table.exists()
    with pytest.raises(MissingTableError, match="some table"):
        table.read()


def test_create_preserves_schema_and_existing_rows(table, pairs):
    table.create(pairs().schema)
    assert table.read().dtypes == pairs().dtypes and table.read().isEmpty()
    table.append(pairs(("a", 1)))
    table.create(pairs().schema)
    assert sorted_rows(table.read()) == [("a", 1)]


def test_overwrite_replaces_schema_with_snapshot_isolation(spark, table, pairs):
    snapshot_df = table.overwrite(pairs(("a", 1)))
    table.overwrite(spark.range(2))
    assert sorted_rows(table.read()) == [(0,), (1,)]
    assert sorted_rows(snapshot_df) == [("a", 1)]


def test_failed_write_preserves_previous_state(spark, table, pairs, stop_before_commit):
    table.overwrite(pairs(("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.overwrite(make_failing_df(spark))
    stop_before_commit("some table")
    with pytest.raises(InterruptedError):
        upsert(table, pairs(("a", 2)), "id", progress={"batch": 1})
    assert sorted_rows(table.read()) == [("a", 1)] and table.progress() == {}
    table.append(pairs(("b", 3)))
    assert sorted_rows(table.read()) == [("a", 1), ("b", 3)]


def test_upsert_replaces_all_rows_per_key_and_rewrites_only_affected_partitions(
    spark, table, pairs
):
    upsert(table, pairs(("a-1", 1), ("a-1", 2), ("a-2", 7), ("b", 1), (None, 1)), "id")
    (unaffected_partition,) = table.partitions_of(pairs(("b", 1)))
    mtimes_before = get_file_mtimes(table.path)
    folders_before = table.live_folders()
    upsert(table, pairs(("a-1", 3), (None, 2), ("c", 1)), "id")
    table.append(pairs(("c", 2)))
    upsert(table, pairs(("a-1", 4), ("a-1", 5)), "id")

    expected = [
        ("a-1", 4),
        ("a-1", 5),
        ("a-2", 7),
        ("b", 1),
        (None, 2),
        ("c", 1),
        ("c", 2),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(*list_live_folders(table)), expected)
    assert "Join" not in get_query_plan(table.read())
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()
    assert (
        table.live_folders()[unaffected_partition]
        == folders_before[unaffected_partition]
    )
    with pytest.raises(ValueError, match="keyed by"):
        upsert(table, pairs(), "n")


def test_replace_where_overwrites_only_matching_rows(table, pairs):
    initial_df = pairs(("a", 1), ("b", 4), ("c", 5), ("d", None))
    table.split_by("coalesce(n div 3, -1)").overwrite(initial_df)
    unaffected_folders = table.live_folders()["part=0"]
    for _ in range(2):
        replace_where(table, pairs(("new", 7), ("outside", 2)), col("n") >= 5)
        assert_same_rows(table.read(), [("a", 1), ("b", 4), ("new", 7), ("d", None)])
    assert table.live_folders()["part=0"] == unaffected_folders
    replace_where(table, pairs(("only", None)), lit(True))
    assert_same_rows(table.read(), [("only", None)])


def test_empty_load_is_noop_and_can_be_rejected(lake, table, pairs):
    table.append(pairs(("a", 1)))
    upsert(lake.table("keyed"), pairs(("a", 1)), "id")
    mtimes_before = get_file_mtimes(lake.root)
    table.append(pairs())
    upsert(lake.table("keyed"), pairs(("a", 0)), "id", version="n")
    with pytest.raises(EmptyLoadError):
        table.overwrite(pairs(), may_empty=False)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_append_merges_schemas(spark, table, pairs):
    table.append(pairs(("a", 1)))
    table.append(spark.createDataFrame([(0.5, "b")], "x double, id string"))
    assert table.read().columns == ["id", "n", "x"]
    assert sorted_rows(table.read()) == [("a", 1, None), ("b", None, 0.5)]
    assert spark.read.parquet(list_live_folders(table)[-1]).columns == ["x", "id"]
    with pytest.raises(TypeError, match="n is stored as int"):
        table.append(spark.createDataFrame([("1",)], "n string"))


def test_partitioned_table_preserves_layout_and_values(spark, lake, pairs):
    Table(spark, lake.path("parted"), partition_by=["id"]).overwrite(pairs())
    table = lake.table("parted")
    table.append(pairs(("007", 1), ("2025-01-01 10:00:00", 2)))
    table.append(pairs(("a/b=c", 3)))
    assert_same_rows(
        table.read(), [("007", 1), ("2025-01-01 10:00:00", 2), ("a/b=c", 3)]
    )
    assert Path(*table.live_folders()["id=007"]).is_dir()


def test_maintenance_compacts_small_files_and_vacuums_current_run_files(
    spark, lake, table, pairs, stop_before_commit
):
    rows = [(f"order-{number}", number) for number in range(3)]
    for row in rows:
        append_new(table, pairs(row), ["id"])
    stop_before_commit("some table")
    with pytest.raises(InterruptedError):
        compact_and_vacuum(lake, ["some table"])
    assert_same_rows(table.read(), rows)

    assert compact_and_vacuum(lake, ["some table"]).collect() == [
        ("some table", 4, 1, [])
    ]
    assert_same_rows(spark.read.parquet(table.path, recursiveFileLookup=True), rows)
    compacted_mtimes = get_file_mtimes(table.path)
    compact_and_vacuum(lake, ["some table"])
    append_new(table, pairs(*rows), ["id"])
    assert get_file_mtimes(table.path) == compacted_mtimes


def test_vacuum_reports_but_retains_earlier_run_files(lake, table, pairs, monkeypatch):
    table.overwrite(pairs(("old", 1)))
    superseded = list_live_folders(table)
    monkeypatch.setattr(files, "_own_folders", set())
    table.overwrite(pairs(("new", 1)).coalesce(1), {"run": 2})
    assert compact_and_vacuum(lake, ["some table"]).first().superseded == superseded
    assert Path(*superseded).is_dir() and table.progress() == {"run": 2}


def test_csv_export_is_portable_and_preserves_row_order(spark, tmp_path, pairs):
    names = ['3/4", matt', " padded ", "two\nlines", "back\\slash", "商行", "#1"]
    df = pairs(*[(name, n) for n, name in enumerate(names)])
    export_csv(df.repartition(3).orderBy("n"), str(tmp_path / "out"))
    assert read_csv_rows(tmp_path / "out") == (
        ["id", "n"],
        [[x, str(n)] for n, x in enumerate(names)],
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_export_replaces_previous_export_only_on_success(spark, tmp_path, pairs):
    export_tables(spark, {"t": pairs(("a", 1))}, str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        export_tables(spark, {"t": make_failing_df(spark)}, str(tmp_path))
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/t")) == [("a", 1)]

    export_tables(spark, {"t": pairs()}, str(tmp_path))
    empty_df = spark.read.parquet(f"{tmp_path}/t")
    assert empty_df.isEmpty() and empty_df.dtypes == pairs().dtypes
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert sorted_rows(spark.read.parquet(str(backup_dir))) == [("a", 1)]


def test_export_does_not_overwrite_unrelated_files(tmp_path, pairs):
    notes_path = tmp_path / "home" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    for path in (notes_path, notes_path.parent):
        with pytest.raises(FileExistsError, match="not an earlier export"):
            export_csv(pairs(("a", 1)), str(path))
    assert notes_path.read_text() == "keep"


def test_materialize_writes_to_scratch_root(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in path for path in materialized_df.inputFiles())


def test_intermediates_are_deleted_on_scope_exit_unless_retained(spark):
    def input_files_exist(df) -> bool:
        return all(
            os.path.exists(path.removeprefix("file://")) for path in df.inputFiles()
        )

    with scratch.Intermediates(spark):
        with scratch.Intermediates(spark) as inner_scope:
            intermediate_df = scratch.materialize(spark.range(5))
            retained_df = inner_scope.keep(intermediate_df.filter("id > 2"))
        assert not input_files_exist(intermediate_df) and retained_df.count() == 2
    assert not input_files_exist(retained_df)


def test_scratch_root_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w/"}
    )
    assert scratch.get_scratch_root(session) == "file:/w"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
