"""Pseudonymized person records that let test systems join on real keys without exposing real personal data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.ordering import with_cumulative_count
from lakewright.sources.tables import load_table

# Values shared by fewer people than this could re-identify someone, so they are never sampled.
MIN_VALUE_FREQUENCY = 5
_SAMPLE_RANGE_BIN_SIZE = 64
DEPARTMENTS = ("Finance", "Logistics", "Research", "Sales", "Support")


def _with_weighted_sample(
    df: DataFrame, people: DataFrame, key: str, col_name: str, value: Column, seed: int
) -> DataFrame:
    """Add a column of ``value`` sampled from ``people``, weighted by frequency and chosen by a hash of the key.

    The column is null if no value reaches ``MIN_VALUE_FREQUENCY``. Each value maps to a range of cumulative counts. The
    range join is binned so that a common value is spread across many tasks, which avoids skew.
    """
    values_df = people.select(key, value.alias(col_name)).filter(F.col(col_name) != "")
    counts_df = (
        values_df.groupBy(col_name)
        .agg(F.count_distinct(key).alias("holders"))
        .filter(F.col("holders") >= MIN_VALUE_FREQUENCY)
    )
    ranges_df = with_cumulative_count(counts_df, [col_name], "holders")
    total_weight = ranges_df.agg(F.sum("holders")).first()[0] or 1
    sample_index = F.pmod(
        F.xxhash64(F.lit(f"{seed}:{col_name}"), key), F.lit(total_weight)
    )
    range_start = F.col("count_before")
    range_end = F.col("count_before") + F.col("holders") - 1
    sample_bin, first_bin, last_bin = (
        F.floor(index / _SAMPLE_RANGE_BIN_SIZE)
        for index in (sample_index, range_start, range_end)
    )
    bins_df = ranges_df.withColumn("_block", F.explode(F.sequence(first_bin, last_bin)))
    join_condition = (F.col("_block") == sample_bin) & sample_index.between(
        range_start, range_end
    )
    return df.join(bins_df, join_condition, "left").select(*df.columns, col_name)


def generate_synthetic_people(people: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """Generate a synthetic record for each row of ``people``.

    The input must have ``full_name``, ``home_city`` and ``home_state`` columns. First name, last name and town are
    sampled independently from their distributions in the input. Sampling is deterministic for a given seed and key, so
    reruns and task retries produce the same result. Email addresses and phone, social security and card numbers come
    from ranges that are never issued, and the nested employment record is entirely synthetic.
    """
    sampled_df = people.select(key)
    for col_name, value in {
        "first_name": F.regexp_extract("full_name", r"(\S+)", 1),
        "last_name": F.regexp_extract("full_name", r"\S\s+(\S+)\s*$", 1),
        "town": F.concat_ws(", ", "home_city", "home_state"),
    }.items():
        sampled_df = _with_weighted_sample(
            sampled_df, people, key, col_name, value, seed
        )

    def sample_int(field: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}:{field}"), key), F.lit(upper_bound))

    def sample_choice(field: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[sample_int(field, len(choices)).cast("int")]

    street = F.format_string("%d Example Street", sample_int("house", 9999) + 1)
    return sampled_df.fillna({"first_name": "Ari", "last_name": "Sample"}).select(
        key,
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        F.format_string("person%s@example.com", key).alias("email"),
        F.concat_ws(", ", street, "town").alias("address"),
        F.format_string("555-01%02d", sample_int("phone", 100)).alias("phone_number"),
        F.format_string(
            "000-%02d-%04d", sample_int("group", 100), sample_int("serial", 10**4)
        ).alias("ssn"),
        F.format_string("0000%012d", sample_int("card", 10**12)).alias(
            "credit_card_number"
        ),
        F.struct(
            sample_choice("department", DEPARTMENTS).alias("department"),
            (sample_int("salary", 120_000) + 30_000).alias("salary"),
            F.date_add(
                F.lit("2010-01-01").cast("date"), sample_int("hired", 5000).cast("int")
            ).alias("hire_date"),
        ).alias("employment"),
    )


def synthetic_shoppers(spark: SparkSession, source: str, *, seed: int = 0) -> DataFrame:
    """Generate a synthetic record for each shopper key, sampling names and towns that are common among shoppers."""
    return generate_synthetic_people(
        load_table(spark, source, "shoppers"), "customer_sk", seed
    )
