"""Join helpers that extend ``DataFrame.join``.

None of them forces a broadcast. Spark broadcasts a side that it has measured to be small, and otherwise shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.layout import fits_broadcast
from lakewright.operators.skew import find_hot_keys


def look_up(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    task_rows: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner or left join facts to a lookup table with one row per key, salting hot keys to avoid skew.

    If the table is too large to broadcast, fact rows with hot keys are salted and the matching lookup rows are
    replicated for each salt. ``keys_from`` is a cheaper DataFrame to scan for hot keys, such as the facts before an
    earlier join. ``task_rows`` is the row count threshold for a hot key; lower it when joined rows are wide.
    ``tasks`` sets the partition count of a shuffle join, which is otherwise left to Spark.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks is not None:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if fits_broadcast(table):
        return facts.join(table, list(keys), how)
    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, keys, task_rows)
    if hot_keys is None:
        return shuffle_join(facts, table, list(keys))
    if facts.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} have different types on the two sides")
    salted_df = facts.withColumn("_salt", hot_keys.salt(facts))
    replicated_df = table.withColumn("_salt", hot_keys.every_salt)
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows. Null keys match each other, as they do in ``groupBy``.

    With no keys, all rows form one group and ``aggregates_df`` must have at most one row.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ] or F.lit(True)
    return df.join(
        aggregates_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def find_duplicate_keys(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their number of ``occurrences``."""
    return (
        lookup_df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def enrich(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table without fan-out. Keys that are missing or duplicated in the lookup table get nulls."""
    value_aggs = [
        F.first(name).alias(name) for name in lookup_df.columns if name not in keys
    ]
    unique_df = (
        lookup_df.groupBy(*keys)
        .agg(F.count("*").alias("_matches"), *value_aggs)
        .filter(F.col("_matches") == 1)
    )
    return look_up(df, unique_df.drop("_matches"), keys, "left")


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. An initial load skips the anti join and its shuffle."""
    existing_keys_df = existing_df.select(*keys)
    return (
        df
        if existing_keys_df.isEmpty()
        else df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
    )
