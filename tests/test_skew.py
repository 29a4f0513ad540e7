"""Tests that skew handling distributes hot keys across tasks and matches standard join and window results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.operators.lookup import BROADCAST_BYTES_SETTING, LookupTable
from ledgerwatch.operators.skew import HotKeys
from ledgerwatch.operators.timeline import MAX, MIN, SUM, Timeline, trailing
from ledgerwatch.schemas import LONG, TEXT, TIMESTAMP, record
from ledgerwatch.session import preferring
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import append_parquet_file, time_after_start, create_df

EVENT_SCHEMA = record(key=TEXT, at=TIMESTAMP, value=LONG)

SKEW_SCENARIOS = {
    "a hot key": lambda rng: ("hot", rng.random() * 1e6, rng.randrange(100)),
    "a hot null key": lambda rng: (None, rng.randrange(1000), rng.randrange(100)),
    "a hot moment": lambda rng: ("hot", 5, rng.randrange(1_000_000)),
    "copies of one row": lambda rng: ("k1", 500, 1),
}


@pytest.fixture(params=SKEW_SCENARIOS)
def events(spark, request, tmp_path):
    """Yield 4,000 events from eight files, half following the skew scenario, with AQE off to prevent coalescing."""
    rng = Random(3)
    rows = [
        (f"k{rng.randrange(200)}", rng.randrange(1000), rng.randrange(100))
        for _ in range(2000)
    ]
    rows += [SKEW_SCENARIOS[request.param](rng) for _ in range(2000)]
    rng.shuffle(rows)
    for file_index in range(8):
        file_records = [
            {"key": key, "at": time_after_start(seconds=offset), "value": value}
            for key, offset, value in rows[file_index::8]
        ]
        append_parquet_file(tmp_path, file_records, EVENT_SCHEMA)
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with preferring(spark, spark_conf):
        yield spark.read.parquet(str(tmp_path))


def get_max_rows_per_task(df) -> int:
    partition_pdf = (
        df.select("*", F.spark_partition_id().alias("task")).toArrow().to_pandas()
    )
    return partition_pdf["task"].value_counts().max()


@pytest.mark.parametrize("fold", [SUM, MAX], ids=["sum", "max"])
def test_running_aggregates(events, fold):
    value_col = F.nullif("value", F.lit(7))
    result_df = Timeline.plan(events, ["key"], ["at"]).running(
        events, "so_far", fold, value_col
    )
    expected_df = events.withColumn(
        "so_far",
        fold.aggregate(value_col).over(Window.partitionBy("key").orderBy("at")),
    )
    assert_rows_equal(result_df, expected_df)
    assert (
        get_max_rows_per_task(result_df) < 1200
        and get_max_rows_per_task(expected_df) >= 2000
    )


@pytest.mark.parametrize("count", [1, 150])
def test_lookback_matches_standard_window_even_across_multiple_slices(events, count):
    def build_lookback_columns(window_spec):
        return {
            "excess": F.sum("value").over(window_spec.rowsBetween(-count, -1))
            - count * F.col("value")
        }

    result_df = Timeline.plan(events, ["key"], ["at", "value"]).look_back(
        events, count, build_lookback_columns
    )
    expected_df = events.withColumns(
        build_lookback_columns(Window.partitionBy("key").orderBy("at", "value"))
    )
    assert_rows_equal(result_df, expected_df)
    # Duplicates on a slice boundary are processed as one row and expanded afterwards, so count them once.
    deduplicated_pdf = (
        result_df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
        .drop_duplicates()
    )
    assert deduplicated_pdf["task"].value_counts().max() < 1200


def test_lookback_over_unsampled_duplicates_is_exact_in_two_scans(events):
    def build_lookback_columns(window_spec):
        return {"total": F.sum("value").over(window_spec.rowsBetween(-3, -1))}

    timeline = Timeline.plan(events.distinct(), ["key"], ["at", "value"])
    duplicated_df = events.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(5)))
    ).drop("copy")
    result_df = timeline.look_back(duplicated_df, 3, build_lookback_columns)
    assert get_physical_plan(result_df).count(") Scan parquet") == (
        2 if timeline.cuts else 1
    )
    assert_rows_equal(
        result_df,
        duplicated_df.withColumns(
            build_lookback_columns(Window.partitionBy("key").orderBy("at", "value"))
        ),
    )
    assert timeline.look_back(
        duplicated_df.where("value < 0"), 3, build_lookback_columns
    ).isEmpty()


@pytest.mark.parametrize("how", ["left", "anti"])
def test_salted_joins(spark, events, how):
    lookup_records = [{"key": key, "note": key} for key in ("hot", "k1", "k2")]
    lookup_df = create_df(spark, lookup_records, record(key=TEXT, note=TEXT))
    result_df = HotKeys.find(events, "key").join(events, lookup_df, how)
    assert_rows_equal(result_df, events.join(lookup_df, "key", how))
    assert get_max_rows_per_task(result_df) < 1200


def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    skewed_df = spark.range(0, 4000, 1, 1).withColumn("key", F.col("id") % 1)
    with preferring(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            get_max_rows_per_task(
                HotKeys.find(skewed_df, "key").join(
                    skewed_df, spark.range(3).toDF("key")
                )
            )
            < 1500
        )


def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        Timeline.plan(spark.range(5000).withColumn("at", F.lit(1)), ["id"], ["at"]).cuts
        == []
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(spark, length, is_broadcast):
    lookup_df = spark.range(20).withColumn("notes", F.array(F.lit("x" * length)))
    with preferring(
        spark,
        {BROADCAST_BYTES_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = LookupTable(lookup_df, "id").attach(spark.range(100))
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 20


def test_large_lookup_is_not_broadcast_when_spark_underestimates_size(spark):
    lookup_df = spark.range(20).withColumn("note", F.lit("x" * 1000))
    with preferring(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        assert "Broadcast" not in get_physical_plan(
            LookupTable(lookup_df, "id").attach(spark.range(100))
        )


def test_trailing_windows_match_brute_force(spark):
    offsets = Random(5).sample(range(-200, 200), 120)
    events_df = create_df(
        spark,
        [
            {"key": "k", "at": time_after_start(seconds=offset), "value": offset}
            for offset in offsets
        ],
        EVENT_SCHEMA,
    )
    result_df = trailing(
        events_df, "key", "at", 17, total=(SUM, "value"), lowest=(MIN, "value")
    )
    windows = {
        end: [offset for offset in offsets if end - 17 < offset <= end]
        for end in offsets
    }
    expected_rows = [(end, sum(window), min(window)) for end, window in windows.items()]
    assert_rows_equal(result_df.select("value", "total", "lowest"), expected_rows)
