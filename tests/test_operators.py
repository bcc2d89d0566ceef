"""Tests for the ordering, join, split and metric operators against simple single-node references."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakewright.operators import (
    aggregates,
    features,
    joins,
    layout,
    metrics,
    ordering,
    skew,
    splits,
)
from lakewright.operators.checksums import fingerprint
from lakewright.operators.profiling import profile_table
from lakewright.operators.python_stages import flat_map_rows, make_model_udf
from lakewright.session import create_small_df
from tests.support import assert_rows, physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with skew and nulls in both `grp` and `value`, with AQE partition coalescing disabled."""
    rng = random.Random(3)
    rows = [
        (
            key,
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice([5, 5, None, rng.randrange(90)]),
        )
        for key in range(900)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield create_small_df(
            spark, rows, "key bigint, grp string, value int"
        ).repartition(5)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_row_number_matches_window_function(skewed, by):
    order = [F.desc_nulls_last("value"), "key"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
    )
    assert_rows(ordering.with_row_number(skewed, order, by), expected_df)


@pytest.mark.parametrize("descending", [False, True])
def test_rank_matches_window_function(skewed, descending):
    order = F.desc_nulls_last("value") if descending else F.asc_nulls_last("value")
    ranked_df = ordering.with_rank(skewed, "value", descending)
    assert_rows(
        ranked_df, skewed.withColumn("rank", F.rank().over(Window.orderBy(order)))
    )
    assert "SinglePartition" not in physical_plan(ranked_df)


def test_ordering_handles_empty_input(skewed):
    assert ordering.with_row_number(
        skewed.filter("key < 0"), ["key"], ["grp"]
    ).isEmpty()
    assert ordering.with_rank(skewed.limit(0), "value").isEmpty()


@pytest.mark.parametrize("window_rows", [0, 200, 1000])
def test_exact_percentiles_select_by_sorted_position(skewed, window_rows):
    values_by_group = {}
    for _, group, value in (
        skewed.filter("value IS NOT NULL").orderBy("value").collect()
    ):
        values_by_group.setdefault(group, []).append(value)
    percentiles = (0, 1, 50, 90, 99, 100)
    expected = [
        (
            group,
            *(
                values[min(len(values) * percentile // 100, len(values) - 1)]
                for percentile in percentiles
            ),
        )
        for group, values in values_by_group.items()
    ]
    assert_rows(
        aggregates.exact_percentiles(
            skewed, ["grp"], "value", percentiles, window_rows
        ),
        expected,
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    assert "Partial" in physical_plan(
        ordering.top_n_per_group(skewed, ["grp"], ["key"], 3)
    )


def test_group_totals_include_null_group(skewed):
    window = Window.partitionBy("grp")
    expected_df = skewed.select(
        "*", F.sum("value").over(window), F.count("value").over(window)
    )
    assert_rows(aggregates.with_group_total(skewed, ["grp"], "value"), expected_df)


def test_rollup_depth_distinguishes_null_keys_from_totals(spark):
    df = create_small_df(spark, [(None, 1), ("a", 2)], "level string, value int")
    assert_rows(
        aggregates.rollup(df, ["level"], F.sum("value")),
        [(0, None, 3), (1, None, 1), (1, "a", 2)],
    )
    assert aggregates.rollup(
        df.filter("value > 9"), ["level"], F.sum("value")
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_key_across_tasks(spark, how):
    key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    fact_df = spark.range(6000, numPartitions=16).select(key)
    lookup_df = spark.range(4000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = joins.look_up(fact_df, lookup_df, ["key"], how)
        assert_rows(joined_df, fact_df.join(lookup_df, "key", how))
        partitioned_df = joined_df.withColumn("task", F.spark_partition_id())
        task_counts = dict(
            partitioned_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    assert task_counts[7] > 3 and task_counts[4] == 1
    assert how == "inner" or task_counts[None] > 3
    with pytest.raises(TypeError, match="different types"):
        joins.look_up(
            fact_df, lookup_df.withColumn("key", F.col("key").cast("int")), ["key"]
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("small_input_bytes", [0, 2**30])
def test_repartition_for_write_splits_only_skewed_partitions(
    spark, monkeypatch, small_input_bytes
):
    monkeypatch.setattr(layout, "SMALL_INPUT_BYTES_PER_CORE", small_input_bytes)
    df = spark.range(3000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id % 200) AS day"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partitioned_df = layout.repartition_for_write(df, ["day"]).withColumn(
            "task", F.spark_partition_id()
        )
        task_counts = Counter(day for day, _ in set(partitioned_df.collect()))
    assert task_counts.pop(-1) > 3 and set(task_counts.values()) == {1}


def test_salt_count_scales_with_key_frequency(spark):
    uniform_df = spark.range(2_000_000).select((F.col("id") % 20).alias("day"))
    assert skew.find_hot_keys(uniform_df, ["day"]) is None
    skewed_df = spark.range(7_000_000, numPartitions=1).selectExpr(
        "id", "greatest(id - 5000000, 0) AS day"
    )
    salted_df = skewed_df.select(
        "day", skew.find_hot_keys(skewed_df, ["day"]).salt(skewed_df).alias("salt")
    )
    assert_rows(
        salted_df.filter("day < 2").distinct(), [(0, 0), (0, 1), (0, 2), (1, 0)]
    )


def test_enrich_does_not_fan_out_on_duplicate_keys(spark):
    df = create_small_df(spark, [(1,), (2,), (3,), (None,)], "key int")
    lookup_df = create_small_df(
        spark,
        [(1, "one"), (2, "two"), (2, "two"), (None, "none")],
        "key int, name string",
    )
    assert_rows(
        joins.enrich(df, lookup_df, ["key"]),
        [(1, "one"), (2, None), (3, None), (None, None)],
    )
    assert_rows(joins.find_duplicate_keys(lookup_df, ["key"]), [(2, 2)])


def _split_into_thirds(rows):
    return {"a": rows // 3, "none": 0, "b": rows // 3, "c": rows - 2 * (rows // 3)}


@pytest.mark.parametrize("rows", [0, 1, 5, 20_000])
def test_random_splits_have_exact_sizes(spark, rows):
    counts_df = (
        splits.split_randomly(spark.range(rows), "id", _split_into_thirds, seed=7)
        .groupBy("split")
        .count()
    )
    assert dict(counts_df.collect()) == {
        name: size for name, size in _split_into_thirds(rows).items() if size
    }


def test_random_splits_depend_only_on_seed_and_keys(spark):
    df = spark.range(20_000)
    split_df = splits.split_randomly(df, "id", _split_into_thirds, seed=7)
    assert_rows(
        splits.split_randomly(
            df.repartition(3), "id", _split_into_thirds, seed=7, sortable_rows=1
        ),
        split_df,
    )
    assert (
        not splits.split_randomly(df, "id", _split_into_thirds, seed=8)
        .exceptAll(split_df)
        .isEmpty()
    )
    assert "Exchange" not in physical_plan(split_df)
    with pytest.raises(ValueError, match="does not divide"):
        splits.split_randomly(df, "id", lambda rows: {"a": 1}, seed=7)


@pytest.mark.parametrize(
    ("periods", "expected"),
    [
        ((1, 1), {"train": 6, "validation": 2, "test": 2}),
        ((2, 0), {"train": 6, "validation": 4}),
    ],
)
def test_time_splits_hold_out_latest_periods(spark, periods, expected):
    split_df = splits.split_by_time(
        spark.range(10).withColumn("day", F.col("id") % 5), "day", *periods
    )
    assert Counter(row.split for row in split_df.collect()) == expected


@pytest.mark.parametrize(
    ("rows", "fraction", "kept"),
    [(0, 0.1, 0), (9, 0.1, 0), (100, 0.29, 29), (30_001, 0.1, 3000)],
)
@pytest.mark.parametrize("first_key", [-50, 2**62])
def test_take_fraction_by_key_returns_lowest_keys(
    spark, rows, fraction, kept, first_key
):
    df = spark.range(first_key, first_key + 3 * rows, 3).repartition(4)
    assert_rows(
        splits.take_fraction_by_key(df, "id", fraction),
        [(first_key + 3 * n, n) for n in range(kept)],
    )


def test_batching_keeps_final_partial_batch(spark):
    batched_df = splits.shuffle_into_batches(
        spark.range(10), "id", seed=1, workers=3, batch_size=3
    )
    assert_rows(
        batched_df.drop("id"),
        [(position, position // 4, position % 4 // 3) for position in range(10)],
    )


def test_numeric_label_encoding_and_min_max_scaling(spark):
    df = create_small_df(spark, [(10,), (9,), (None,), (10,)], "value int")
    assert_rows(features.build_encoding_table(df, "value", "code"), [(9, 0), (10, 1)])
    assert_rows(
        df.select(features.min_max_scale(F.col("value"), df)),
        [(1.0,), (0.0,), (None,), (1.0,)],
    )
    constant_df = df.filter("value = 10")
    assert_rows(
        constant_df.select(features.min_max_scale(F.col("value"), constant_df)),
        [(None,), (None,)],
    )


def test_regression_errors(spark):
    predictions_df = create_small_df(
        spark, [(0.0, 0.0), (100.0, 50.0)], "actual double, predicted double"
    )
    assert_rows(
        predictions_df.agg(*metrics.regression_errors()), [(2, 1250.0, 25.0, 100 / 3)]
    )


def test_classification_report_includes_predicted_classes_with_zero_support(spark):
    predictions_df = create_small_df(
        spark, [(0, 0), (0, 0), (0, 2), (1, 0)], "label int, predicted int"
    )
    expected = [
        (0, 3, 3, 2, 2 / 3, 2 / 3),
        (1, 1, 0, 0, 0.0, 0.0),
        (2, 0, 1, 0, 0.0, 0.0),
        (None, 4, 4, 2, 0.5, 0.5),
    ]
    assert_rows(metrics.classification_report(predictions_df), expected)
    assert metrics.compute_overall_metrics(predictions_df.limit(0))["accuracy"] is None
    cells = {
        tuple(row[:2]): tuple(row[2:])
        for row in metrics.confusion_matrix(predictions_df, range(3)).collect()
    }
    assert (len(cells), cells[1, 0], cells[1, 1], cells[2, 2]) == (
        9,
        (1, 1, 1.0),
        (1, 0, 0.0),
        (0, 0, 0.0),
    )


def test_profile_statistics_use_only_finite_numeric_scalars(spark):
    rows = [(1.0, "", {"inner": None}, 7), (3.0, None, None, None)]
    rows += [(math.nan, "x", None, None), (math.inf, "x", None, None)]
    df = create_small_df(
        spark, rows, "`a.b` double, text string, nested struct<inner:int>, lone int"
    )
    null_stats = (None,) * 4
    expected = [
        ("a.b", 4, 0, 1.0, 3.0, 2.0, math.sqrt(2)),
        ("text", 4, 1, *null_stats),
        ("nested", 4, 3, *null_stats),
        ("lone", 4, 3, 7.0, 7.0, 7.0, None),
    ]
    assert_rows(profile_table(df), expected)
    assert_rows(
        profile_table(df.limit(0)), [(name, 0, 0, *null_stats) for name in df.columns]
    )


def test_fingerprint_ignores_row_order_but_not_null_positions(spark):
    def fingerprint_rows(*rows):
        return fingerprint(
            create_small_df(spark, rows, "a int, b int, values array<int>")
        )

    first, second = (1, None, [None, 2]), (2, 2, None)
    assert fingerprint_rows(first, second) == fingerprint_rows(second, first)
    variants = [(None, 1, [None, 2]), (1, None, [2, None]), (1, None, [2]), first]
    assert len({fingerprint_rows(row)["checksum"] for row in variants}) == len(variants)
    assert fingerprint_rows(first, first, second) != fingerprint_rows(
        second, second, second
    )


def test_flat_map_expands_one_row_into_multiple_batches(spark):
    expanded_df = flat_map_rows(
        spark.range(1),
        lambda _: ((n, b"x" * 2**20) for n in range(20)),
        "n int, body binary",
    )
    assert expanded_df.agg(F.sum("n"), F.sum(F.octet_length("body"))).first() == (
        190,
        20 * 2**20,
    )


def test_model_udf_loads_model_once_and_respects_batch_size(spark):
    def load_model():
        calls = []

        def predict(batch):
            calls.append(len(batch))
            return [(len(calls), len(batch))] * len(batch)

        return predict

    prediction = make_model_udf(load_model, "struct<call:int,size:int>", batch_size=4)(
        F.col("id")
    )
    assert_rows(
        spark.range(10, numPartitions=1).select(prediction).distinct(),
        [((1, 4),), ((2, 4),), ((3, 2),)],
    )
