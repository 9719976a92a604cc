"""Tests for the skew-safe operators against brute-force reference results."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from chainwright.operators import joins
from chainwright.operators.components import connected_components
from chainwright.operators.joins import lookup_join, semi_join, range_join
from chainwright.operators.running import (
    agg_following,
    add_running_columns,
    add_running_columns_by_id,
    aggregate_as_of,
    agg_preceding,
    agg_overall,
    position,
    agg_cumulative,
)
from tests.building import at, make_df, collect_sorted


@pytest.mark.parametrize("blocks", ["ids", "ranges", "one range"])
def test_running_aggregates_span_block_boundaries(spark, settings, blocks):
    rng = Random(1)
    rows = [
        {
            "key": rng.choice("aaaabc"),
            "id": row_id,
            "value": rng.choice([None, -3, 4, 9, 20]),
        }
        for row_id in sorted(rng.sample(range(-200_000, 200_000), 200))
    ]
    value_col = F.col("value")
    columns = {
        "place": position(),
        "total": agg_cumulative(F.sum, value_col),
        "earlier": agg_preceding(F.max, value_col),
        "later": agg_following(F.min, value_col),
        "whole": agg_overall(F.sum, value_col),
    }
    source_df = make_df(spark, {"key": "string", "id": "bigint", "value": "int"}, rows)
    settings(
        {"spark.sql.adaptive.coalescePartitions.enabled": str(blocks == "one range")}
    )
    if blocks == "ids":
        result_df = add_running_columns_by_id(source_df, ["key"], **columns)
    else:
        result_df = add_running_columns(source_df, ["key"], ["id"], **columns)

    def agg_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    expected = []
    for key in "abc":
        group_rows = [row for row in rows if row["key"] == key]
        values = [row["value"] for row in group_rows]
        expected += [
            (
                *row.values(),
                index + 1,
                agg_non_null(sum, values[: index + 1]),
                agg_non_null(max, values[:index]),
                agg_non_null(min, values[index + 1 :]),
                agg_non_null(sum, values),
            )
            for index, row in enumerate(group_rows)
        ]
    assert collect_sorted(result_df) == expected


def test_aggregate_as_of_includes_events_with_equal_timestamp(spark):
    schema = {"key": "string", "time": "int"}
    probes = [{"key": key, "time": time} for key in "ab" for time in (0, 2, 2, 9)]
    events = [{"key": "a", "time": time, "seen": 1} for time in (1, 2, 2, 3)]
    result_df = aggregate_as_of(
        make_df(spark, schema, probes),
        make_df(spark, {**schema, "seen": "int"}, events),
        ["key"],
        "time",
        seen=F.sum,
    )
    assert [seen for *_, seen in collect_sorted(result_df)] == [
        None,
        3,
        3,
        4,
        None,
        None,
        None,
        None,
    ]


def test_range_join_matches_points_to_intervals_of_any_length(spark):
    rng = Random(2)

    def random_offset() -> timedelta:
        return timedelta(microseconds=rng.randint(-2, 5) * 8 ** rng.randrange(18))

    starts = [at(0) + random_offset() for _ in range(120)]
    intervals = [
        {"key": rng.choice("ab"), "start": s, "end": s + random_offset()}
        for s in starts
    ]
    timestamps = starts + [interval["end"] for interval in intervals]
    points = [{"key": rng.choice("abc"), "at": timestamp} for timestamp in timestamps]
    joined_df = range_join(
        make_df(
            spark,
            {"key": "string", "start": "timestamp_ntz", "end": "timestamp_ntz"},
            intervals,
        ),
        make_df(spark, {"key": "string", "at": "timestamp_ntz"}, points),
        ["key"],
        F.col("start"),
        F.col("end"),
        F.col("at"),
    )
    assert collect_sorted(joined_df) == sorted(
        (*interval.values(), point["at"])
        for interval in intervals
        for point in points
        if interval["key"] == point["key"]
        and interval["start"] <= point["at"] < interval["end"]
    )


def test_null_join_keys_never_match(spark):
    df = make_df(spark, {"key": "string"}, [{"key": "a"}, {"key": None}])
    lookup_df = df.withColumn("found", F.lit(1))
    assert collect_sorted(lookup_join(df, lookup_df, ["key"])) == [
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted(semi_join(df, df), "key") == ["a"]


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [*range(300), 1, 3, None]
    df = make_df(spark, {"key": "bigint"}, [{"key": key} for key in keys])
    unmatched_df = joins.anti_join(df, df.filter("key % 3 = 0 OR key IS NULL"))
    assert collect_sorted(unmatched_df, "key") == [
        1,
        *(key for key in range(300) if key % 3),
        None,
    ]


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 130)]
    cycle_edges = [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    edges = [
        {"a": a, "b": b}
        for a, b in [*zip(path_nodes, path_nodes[1:]), *star_edges, *cycle_edges]
    ]
    components_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges), "a", "b"
    )
    nodes = [*range(1, 60), *range(101, 130), 199, 201, 202]
    assert collect_sorted(components_df) == [
        (node, node // 100 * 100) for node in nodes
    ]
