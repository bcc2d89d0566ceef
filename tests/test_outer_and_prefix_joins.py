"""Tests for the full outer join, table diff and prefix join against brute-force references."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakewright.operators import table_diff
from lakewright.operators.full_join import full_join
from lakewright.operators.table_diff import apply_diff, diff_tables
from lakewright.plans.governance.objects import AS_OF
from lakewright.plans.governance.rule_table import evaluate_lifecycle_rules
from lakewright.session import create_small_df
from tests.support import assert_rows, physical_plan, settings, create_table_df

LIFECYCLE_RULES_SCHEMA = "bucket string, prefix string, action string, days int"


def _expected_full_outer_join(left, right):
    left_keys, right_keys = ({row[:2] for row in rows} for rows in (left, right))
    return [
        *(
            (*l_row[:2], "both", l_row[2], r_row[2])
            for l_row in left
            for r_row in right
            if l_row[:2] == r_row[:2]
        ),
        *(
            (*l_row[:2], "left", l_row[2], None)
            for l_row in left
            if l_row[:2] not in right_keys
        ),
        *(
            (*r_row[:2], "right", None, r_row[2])
            for r_row in right
            if r_row[:2] not in left_keys
        ),
    ]


def _create_join_inputs(spark, *sides):
    return (
        create_small_df(spark, rows, "a int, `b.c` int, value int").repartition(4)
        for rows in sides
    )


def test_full_join_is_null_safe_and_preserves_all_rows(spark):
    left = [(1, None, 1), (1, None, 1), (None, 1, 2), (2, 2, None)]
    right = [(1, None, 3), (1, None, 4), (None, None, None)]
    for sides in [(left, right), (left, []), ([], [])]:
        joined_df = full_join(*_create_join_inputs(spark, *sides), ["a", "b.c"])
        assert joined_df.columns == [
            "a",
            "b.c",
            "found_in",
            "left_value",
            "right_value",
        ]
        assert_rows(joined_df, _expected_full_outer_join(*sides))


@pytest.mark.usefixtures("as_if_large")
def test_full_join_splits_hot_keys_on_either_side_without_spurious_unmatched_rows(
    spark,
):
    sizes = {
        (None, 5): (1500, 2),
        (5, None): (0, 1),
        (1, 1): (1, 900),
        (2, 2): (700, 0),
        (3, 3): (0, 700),
    }
    sizes |= {(4, 4): (250, 250)} | {(9, i): (i % 3, i % 2) for i in range(60)}
    left, right = (
        [(*key, value) for key, size in sizes.items() for value in range(size[side])]
        for side in (0, 1)
    )
    duplicates = [(7, 7, 0)] * 2000
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = full_join(
            *_create_join_inputs(spark, left + duplicates, right + duplicates[:1]),
            ["a", "b.c"],
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        _expected_full_outer_join(left + duplicates, right + duplicates[:1])
    )
    task_counts = Counter(key for key, _ in {(row[:2], row.task) for row in rows})
    assert all(task_counts[key] > 2 for key, size in sizes.items() if max(size) > 500)


def _expected_diff(old, new):
    unmatched_by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate(
        [Counter(old) - Counter(new), Counter(new) - Counter(old)]
    ):
        for row in rows.elements():
            unmatched_by_key[row[:2]][side].append(row[2])
    for key, (removed, added) in unmatched_by_key.items():
        if len(removed) == len(added) == 1:
            yield *key, "changed", *removed, *added
        else:
            yield from ((*key, "removed", value, None) for value in removed)
            yield from ((*key, "added", None, value) for value in added)


@pytest.mark.usefixtures("as_if_large")
def test_diff_matches_multiset_difference_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(table_diff, "COPIES_AT_ONCE", 64)
    rng, values = random.Random(0), [None, *range(14)]
    old, new = (
        [(*rng.choices(values, k=2), rng.choice(values[:3])) for _ in range(300)]
        for _ in range(2)
    )
    old += [(None, None, value) for value in range(900)] + [(50, 50, 0)] * 5
    new += [(None, None, value) for value in range(400, 1500)] + [(50, 50, 0)] * 700
    old_df, new_df = _create_join_inputs(spark, old, new)
    diff_df = diff_tables(old_df, new_df.select("value", "a", "`b.c`"), ["a", "b.c"])
    assert diff_df.columns == ["a", "b.c", "change", "old_value", "new_value"]
    assert_rows(diff_df, _expected_diff(old, new))
    assert_rows(apply_diff(old_df, diff_df, ["a", "b.c"]), new)
    with pytest.raises(ValueError, match="not made from this version"):
        apply_diff(new_df, diff_df, ["a", "b.c"])


def test_diff_supports_complex_types_and_arbitrary_column_names(spark):
    schema = "key string, copies map<string,int>, lane struct<x:array<double>>, change binary"
    old = [
        ("k", {"a": 1, "b": 2}, {"x": [math.nan, None]}, b"1"),
        ("K", {}, None, b""),
        ("k ", None, None, None),
    ]
    new = [
        ("k", {"b": 2, "a": 1}, {"x": [math.nan, None]}, b"1"),
        ("K", {}, {"x": None}, b""),
        ("", None, None, None),
    ]
    old, new = (create_small_df(spark, rows, schema) for rows in (old, new))
    unmatched_keys = [("k ", "removed"), ("", "added")]
    assert_rows(
        diff_tables(old, new, ["key"]).select("key", "change"),
        [("K", "changed"), *unmatched_keys],
    )
    assert_rows(
        diff_tables(old.select("key"), new.select("key"), ["key"]), unmatched_keys
    )
    assert diff_tables(old, old, ["key"]).collect() == []
    with pytest.raises(ValueError, match="same columns"):
        diff_tables(old, new.drop("lane"), ["key"])


def _expected_lifecycle_actions(objects, rules):
    rules = {
        (bucket, prefix or "", action, days) for bucket, prefix, action, days in rules
    }
    for obj in objects:
        name, age = (
            obj["object_name"],
            obj["last_modified"] and (AS_OF - obj["last_modified"]).days,
        )
        matching_rules = [
            rule
            for rule in rules
            if name.startswith(rule[1]) and rule[0] in (None, obj["bucket"])
        ]
        due_rules = (
            []
            if obj["is_dir"] or age is None
            else [rule for rule in matching_rules if age >= rule[3]]
        )
        allowed_actions = (
            ["expire"] if obj["storage_class"] == "COLD" else ["expire", "transition"]
        )
        candidates = [
            (action, -len(prefix), prefix)
            for _, prefix, action, _ in due_rules
            if action in allowed_actions
        ]
        action, _, prefix = min(candidates, default=("keep", 0, None))
        yield obj["bucket"], name, len(matching_rules), age, action, prefix


@pytest.mark.usefixtures("as_if_large")
def test_lifecycle_actions_match_brute_force_with_100k_rules(spark):
    rng = random.Random(0)
    rules = {("a", None, "transition", 380), ("a", "", "transition", 380)}

    def generate_name(min_length, max_length):
        return "".join(rng.choices("aA/%_𝒵", k=rng.randint(min_length, max_length)))

    while len(rules) < 100_000:
        action = rng.choice(["expire", "transition", "transition"])
        rules.add(
            (
                rng.choice(["a", "a/", None]),
                generate_name(4, 9),
                action,
                rng.randrange(1000),
            )
        )
    objects = [
        {
            "bucket": rng.choice(["a", "a/", "*"]),
            "object_name": object_name,
            "is_dir": rng.random() < 0.1,
            "last_modified": rng.choice(
                [None, *[AS_OF - timedelta(hours=rng.randrange(-30, 9600))] * 9]
            ),
            "storage_class": rng.choice([None, "COLD", "STANDARD"]),
        }
        for object_name in sorted({generate_name(0, 10) for _ in range(500)})
    ]
    objects_df = create_table_df(spark, "bucket_objects", objects)
    actions_df, subset_actions_df = (
        evaluate_lifecycle_rules(
            objects_df,
            create_small_df(spark, [*rules][:size] * 2, LIFECYCLE_RULES_SCHEMA),
        )
        for size in (100_000, 50)
    )
    plans = [
        re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)
        for df in (actions_df, subset_actions_df)
    ]
    assert plans[0] == plans[1] and not {
        "BroadcastNestedLoopJoin",
        "CartesianProduct",
    } & set(plans[0])
    expected = list(_expected_lifecycle_actions(objects, rules))
    assert {row[4] for row in expected} == {"keep", "expire", "transition"}
    assert_rows(actions_df, expected)
    assert_rows(
        evaluate_lifecycle_rules(
            objects_df, create_small_df(spark, [], LIFECYCLE_RULES_SCHEMA)
        ),
        _expected_lifecycle_actions(objects, []),
    )
    with pytest.raises(ValueError, match="2 rules"):
        evaluate_lifecycle_rules(
            objects_df,
            create_small_df(
                spark,
                [("a", "", "delete", 1), ("a", "", "expire", None)],
                LIFECYCLE_RULES_SCHEMA,
            ),
        )
