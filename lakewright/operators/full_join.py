"""A null-safe full outer join that salts hot keys to avoid skew.

Spark can neither broadcast a side of a full join nor split its skewed partitions, because a row replicated across
tasks would be reported as unmatched by every task in which it finds no match. Here a row is replicated only if its key
was seen on the other side. It is then guaranteed a match in some task, so its unmatched replicas can be dropped.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import join_group_aggregates
from lakewright.operators.layout import fits_broadcast
from lakewright.operators.skew import HotKeys, build_hot_key_table
from lakewright.sources.workspace import materialize

SIDES = ("left", "right")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _salt_join_sides(
    sides: dict[str, DataFrame], keys: list[str], task_rows: int | None
) -> dict[str, DataFrame]:
    """Add ``left_salt`` and ``right_salt`` to both sides.

    Each row gets one salt for its own side and is replicated across all salts of the other side.
    """
    hot_key_dfs = (
        build_hot_key_table(df, keys, f"{side}_salts", task_rows)
        for side, df in sides.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), hot_key_dfs
    )
    hot_keys_df = materialize(
        combined_df.groupBy(*keys).agg(
            *(F.max(f"{side}_salts").alias(f"{side}_salts") for side in SIDES)
        )
    )
    hot_keys = {
        side: HotKeys(keys, F.coalesce(f"{side}_salts", F.lit(1))) for side in SIDES
    }
    return {
        side: join_group_aggregates(sides[side], F.broadcast(hot_keys_df), keys, "left")
        .withColumn(f"{side}_salt", hot_keys[side].salt(sides[side]))
        .withColumn(f"{other_side}_salt", hot_keys[other_side].every_salt)
        .withColumn("is_repeated", hot_keys[other_side].salts > 1)
        for side, other_side in (SIDES, SIDES[::-1])
    }


def full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    prefixes: tuple[str, str] = ("left_", "right_"),
    indicator: str = "found_in",
    task_rows: int | None = None,
) -> DataFrame:
    """Full outer join two DataFrames on ``keys``. Unmatched rows get nulls for the missing side.

    The result has the join keys once, an ``indicator`` column (left, right or both), and then the remaining columns.
    Column names present on both sides get ``prefixes``. Null keys match each other, and a key duplicated on both sides
    yields every pair of its rows. ``task_rows`` is the row count threshold for a hot key.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    input_dfs = dict(zip(SIDES, (left, right)))
    value_cols = {
        side: [name for name in df.columns if name not in keys]
        for side, df in input_dfs.items()
    }

    def alias_columns(side: str) -> DataFrame:
        aliases = [*key_aliases, *(f"value{i}" for i in range(len(value_cols[side])))]
        return (
            input_dfs[side]
            .select(*map(column_named, [*keys, *value_cols[side]]))
            .toDF(*aliases)
        )

    sides, join_keys = {
        side: alias_columns(side).withColumn("is_repeated", F.lit(False))
        for side in SIDES
    }, key_aliases
    if not all(map(fits_broadcast, input_dfs.values())):
        sides, join_keys = _salt_join_sides(sides, key_aliases, task_rows), [
            *key_aliases,
            "left_salt",
            "right_salt",
        ]
    join_condition = [
        F.col(f"left.{name}").eqNullSafe(F.col(f"right.{name}")) for name in join_keys
    ]
    joined_df = (
        sides["left"]
        .alias("left")
        .join(sides["right"].alias("right"), join_condition, "full")
    )

    in_left, in_right = (F.col(f"{side}.is_repeated").isNotNull() for side in SIDES)
    common_cols = set(value_cols["left"]) & set(value_cols["right"])
    return joined_df.filter(
        (in_left & in_right) | ~F.coalesce("left.is_repeated", "right.is_repeated")
    ).select(
        *(
            F.coalesce(f"left.{alias}", f"right.{alias}").alias(key)
            for alias, key in zip(key_aliases, keys)
        ),
        F.when(in_left & in_right, "both")
        .when(in_left, "left")
        .otherwise("right")
        .alias(indicator),
        *(
            F.col(f"{side}.value{i}").alias(
                prefix + name if name in common_cols else name
            )
            for side, prefix in zip(SIDES, prefixes)
            for i, name in enumerate(value_cols[side])
        ),
    )
