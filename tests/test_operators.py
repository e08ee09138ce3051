"""Tests for the DataFrame operators, checked against plain Python results on small datasets."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import asc, col, collect_list, desc, lit

from saleslake.operators import history, quality, ranking
from saleslake.operators.columns import normalize_names
from saleslake.operators.components import connected_components
from saleslake.operators.incremental import (
    filter_after_watermark,
    high_water_mark,
    filter_new_records,
)
from saleslake.operators.lookup import lookup, lookup_by_name, join_run_as_of
from saleslake.operators.nested import flatten_child, flatten_latest
from saleslake.operators.profile import profile_columns
from saleslake.operators.series import fill_days
from saleslake.operators.versions import (
    first_per_key,
    latest_per_key,
    since_first_match,
)
from tests.comparing import assert_same_rows


def test_deduplication_selects_entire_row_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 1, "x")]
    df = spark.createDataFrame(rows, "id string, run int, note string")
    assert_same_rows(
        latest_per_key(df, ["id"], "run"), [("a", 2, None), (None, 1, "x")]
    )
    assert_same_rows(
        first_per_key(df, ["id"], "run"), [("a", 1, "old"), (None, 1, "x")]
    )


def test_skipping_early_runs_does_not_select_superseded_versions(spark):
    rows = [("old", 1, 0), ("moved out", 2, 9), ("moved out", 3, 0), ("moved in", 1, 0)]
    df = spark.createDataFrame(
        [*rows, ("moved in", 4, 9)], "id string, run int, day int"
    )
    recent_df = since_first_match(df, col("day") > 5, "run")
    assert recent_df.count() == 3
    assert_same_rows(
        latest_per_key(recent_df, ["id"], "run").filter("day > 5"), [("moved in", 4, 9)]
    )


def test_flattening_keeps_empty_documents_and_null_elements(spark):
    rows = [("two", 1, [None, (5,)]), ("empty", 1, []), ("null", 1, None)]
    documents_df = spark.createDataFrame(
        rows, "id string, run int, items array<struct<qty:int>>"
    )
    expected = [("two", 1, None), ("two", 2, 5), ("empty", 0, None), ("null", 0, None)]
    for flattened_df in (
        flatten_child(documents_df, "items", {"units": "qty"}, "no"),
        flatten_latest(documents_df, "id", "run", "items", {"units": "qty"}, "no"),
    ):
        assert_same_rows(flattened_df.select("id", "no", "units"), expected)


def test_normalize_names(spark):
    df = spark.range(1).selectExpr("id AS `Due Date`", "id AS TOTAL")
    assert normalize_names(df).columns == ["due_date", "total"]


def test_lookup_matches_int_and_bigint_keys_but_not_nulls(spark):
    df = spark.createDataFrame([(1,), (2**40,), (None,)], "n bigint")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "number int, word string"
    )
    joined_df = lookup(df, lookup_df, {"number": "n"})
    assert_same_rows(joined_df, [(1, "one"), (2**40, None), (None, None)])


def test_lookup_by_name_does_not_fan_out_on_duplicate_names(spark):
    df = spark.createDataFrame([("acme ",), ("other",), (None,)], "customer string")
    lookup_df = spark.createDataFrame(
        [(2, "Acme"), (1, " ACME"), (3, None)], "id int, name string"
    )
    joined_df = lookup_by_name(
        df, "customer", lookup_df, "name", prefer="id", take=["id"]
    )
    assert_same_rows(joined_df, [("acme ", 1), ("other", None), (None, None)])


def test_as_of_join_selects_latest_run_on_or_before_date(spark):
    morning = datetime(2025, 1, 5, 8)
    evening = datetime(2025, 1, 5, 22)
    latest_run = datetime(2025, 1, 9)
    runs_df = spark.createDataFrame(
        [(morning,), (evening,), (latest_run,)], "run timestamp_ntz"
    )
    expected = [
        (date(2025, 1, 4), None),
        (date(2025, 1, 5), evening),
        (date(2025, 1, 8), evening),
    ]
    expected += [
        (date(2025, 1, 9), latest_run),
        (date(2999, 1, 1), latest_run),
        (None, None),
    ]
    dates_df = spark.createDataFrame([(day,) for day, _ in expected], "day date")
    assert_same_rows(join_run_as_of(dates_df, "day", runs_df, "run"), expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [(rng.choice([7, 7, rng.randrange(100)]), row_id) for row_id in range(3000)]
    df = spark.createDataFrame(rows, "score int, id int")
    numbered_df = ranking.number_rows(df, [desc("score"), asc("id")])
    ordered_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert len(numbered_df.inputFiles()) > 4
    assert_same_rows(
        numbered_df, [(rank, *row) for rank, row in enumerate(ordered_rows, start=1)]
    )


def test_top_n_breaks_ties_by_name(spark):
    rows = [("g", "b", 5), ("g", "a", 5), ("g", "c", 9), ("h", "d", 1)]
    totals_df = spark.createDataFrame(rows, "group string, name string, value int")
    assert_same_rows(
        ranking.top_n(totals_df, "value", "name", 2), [(1, *rows[2]), (2, *rows[1])]
    )
    assert_same_rows(
        ranking.top_n_per_group(totals_df, "group", "value", "name", 2), rows[1:]
    )
    ranked_df = ranking.with_top_ranks(totals_df, "name", {"place": "value"}, 2)
    assert_same_rows(
        ranked_df.select("name", "place"),
        [("c", 1), ("a", 2), ("b", None), ("d", None)],
    )


def test_fill_days_fills_gaps_within_each_series_date_range(spark):
    rows = [("a", date(2025, 1, 1), 1.0), ("a", date(2025, 1, 3), 2.0)]
    rows += [("b", date(2025, 1, 9), 3.0)]
    daily_df = spark.createDataFrame(rows, "key string, day date, value double")
    assert_same_rows(
        fill_days(daily_df, "day", ["key"]), [*rows, ("a", date(2025, 1, 2), 0.0)]
    )


def test_watermark_is_exclusive_and_time_zone_independent(spark, lake, set_conf):
    set_conf({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_times = [datetime(2025, 3, 30, 2, 30, 0, micros) for micros in (1, 2)]
    df = spark.createDataFrame([(ts,) for ts in dst_gap_times], "at timestamp_ntz")
    table = lake.table("marked")
    assert filter_after_watermark(df, "at", high_water_mark(table, "at")).count() == 2
    table.append(df.orderBy("at").limit(1))
    assert_same_rows(
        filter_after_watermark(df, "at", high_water_mark(table, "at")),
        [(dst_gap_times[1],)],
    )


def test_filter_new_records_compares_null_keys_and_versions(spark, lake):
    table = lake.table("known")
    schema = "id string, run int"
    table.append(spark.createDataFrame([("a", 2), ("b", 2), (None, 2)], schema))
    incoming_df = spark.createDataFrame(
        [("a", 1), ("b", 3), (None, 2), ("c", 1)], schema
    )
    assert_same_rows(filter_new_records(incoming_df, table, ["id"]), [("c", 1)])
    assert_same_rows(
        filter_new_records(incoming_df, table, ["id"], "run"), [("b", 3), ("c", 1)]
    )


def test_scd2_tracks_updates_deletes_and_reinserts(spark, lake):
    table = lake.table("history")
    snapshots = {
        "2025-01-01": {"changes": None, "returns": "x"},
        "2025-02-01": {"changes": "set"},
        "2025-03-01": {"changes": None, "returns": "x"},
    }
    for run in [*snapshots, "2025-02-01", "2025-03-01"]:
        rows = [
            (key, note, date.fromisoformat(run)) for key, note in snapshots[run].items()
        ]
        snapshot_df = spark.createDataFrame(
            rows, "id string, note string, version_from date"
        )
        history.merge_scd2_snapshot(
            table, snapshot_df, run, "id", ["note"], close_missing=True
        )

    assert table.read().count() == 5
    for run, snapshot in snapshots.items():
        as_of_df = history.versions_at(table.read(), lit(date.fromisoformat(run)))
        assert_same_rows(as_of_df.select("id", "note"), snapshot.items())
    current_df = history.current_versions(table.read()).select("id", "version_no")
    assert_same_rows(current_df, [("changes", 3), ("returns", 2)])


def make_graphs():
    rng = random.Random(5)
    return {
        "long chain": [(node, node + 1) for node in range(1500)],
        "hub": [(0, node) for node in range(1500)],
        "scattered": [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] * 2,
        "only loops": [(1, 1)],
    }


@pytest.mark.parametrize("shape", make_graphs())
def test_connected_components_match_python_reference(spark, shape):
    edges = make_graphs()[shape]
    component_by_node = {}
    for edge in edges:
        if edge[0] != edge[1]:
            merged = frozenset().union(
                *[component_by_node.get(node, {node}) for node in edge]
            )
            component_by_node |= dict.fromkeys(merged, merged)

    labels_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    actual = labels_df.groupBy("component").agg(collect_list("node")).collect()
    expected = sorted(
        sorted(component) for component in set(component_by_node.values())
    )
    assert sorted(sorted(nodes) for _, nodes in actual) == expected
    assert all(label in nodes for label, nodes in actual)


def test_quality_checks_all_run_and_report_overall_status(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "", "x")]
    models = {"m": spark.createDataFrame(rows, "id int, name string, note string")}

    not_null_result = quality.check_not_null(models, {"m": ["note", "gone", "name"]})
    expected = [("m", "note", 3, 2, False), ("m", "gone", 3, None, False)]
    assert_same_rows(not_null_result.rows, [*expected, ("m", "name", 3, 0, True)])
    assert (
        not_null_result.missing_columns == [("m", "gone")]
        and not not_null_result.passed()
    )
    assert quality.check_not_null(models, {"m": ["id", "name"]}).passed()

    unique_result = quality.check_unique(models, {"m": ["name", "note"]})
    assert_same_rows(unique_result.rows, [("m", "name", "a", 2)])
    assert (
        not unique_result.passed()
        and not quality.check_unique(models, {"m": ["gone"]}).passed()
    )
    assert quality.check_unique(models, {"m": ["id", "note"]}).passed()
    summary = quality.summarize_unique(models, {"m": ["name", "gone"]})
    assert_same_rows(
        summary.rows, [("m", "name", 3, 1, False), ("m", "gone", 3, None, False)]
    )


def test_profile_reports_types_and_column_count(spark):
    df = spark.createDataFrame(
        [(2, "", [1]), (10, None, None)], "n int, s string, l array<int>"
    )
    expected = [
        ("n", "int", 0, None, None, 2.0, 10.0, 2, 3),
        ("s", "string", 1, "", "", None, None, 2, 3),
        ("l", "array<int>", 1, None, None, None, None, 2, 3),
    ]
    assert_same_rows(profile_columns(df), expected)
