"""Panel data of small-business density by county and month, enriched with census features."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.functions.parsing import parse_whole
from lakewright.operators.features import build_encoding_table, min_max_scale
from lakewright.operators.joins import enrich, look_up, find_duplicate_keys
from lakewright.operators.layout import spread
from lakewright.operators.splits import split_by_time
from lakewright.session import run_in_parallel
from lakewright.sources.commits import store
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.objects import bucket_objects
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

PANEL_CSV_LAYOUT = CsvLayout(
    {"cfips": "bigint", "state": "string", "month_start": "date", "density": "double"}
)
CENSUS_CSV_LAYOUT = CsvLayout(
    {
        "geo_id": "string",
        "pop_18_24": "double",
        "degree_18_24": "double",
        "pop_25_up": "double",
        "bachelor_25_up": "double",
        "graduate_25_up": "double",
    }
)

# Maps each year with no census data yet to the year whose data is carried forward.
CARRY_FORWARD_YEARS = {2022: 2021}


def parse_panel_rows(objects: DataFrame) -> DataFrame:
    """Parse cfips, state, month_start and density from rows with a county and a valid date, keeping duplicates."""
    records = PANEL_CSV_LAYOUT.records(spread(objects.select("object_name", "content")))
    return records.filter(
        F.col("cfips").isNotNull() & F.col("month_start").isNotNull()
    ).select(*PANEL_CSV_LAYOUT.columns)


def compute_degree_shares(
    objects: DataFrame, carry_forward_years: Mapping[int, int] = CARRY_FORWARD_YEARS
) -> DataFrame:
    """Compute the shares of adults with bachelor's and graduate degrees by county and year from ``YEAR/*.csv``."""
    file_year = parse_whole(F.substring_index("object_name", "/", 1), "int")
    years = F.array(
        file_year,
        *(
            F.when(file_year == known, missing)
            for missing, known in carry_forward_years.items()
        ),
    )
    population = F.col("pop_18_24") + F.col("pop_25_up")
    return CENSUS_CSV_LAYOUT.records(objects).select(
        parse_whole(F.regexp_extract("geo_id", r"US(\d+)\z", 1)).alias("cfips"),
        F.explode(F.array_compact(years)).alias("year"),
        ratio(F.col("degree_18_24") + F.col("bachelor_25_up"), population).alias(
            "pct_bachelors"
        ),
        ratio("graduate_25_up", population).alias("pct_graduate"),
    )


def build_panel_features(panel: DataFrame, census: DataFrame, output: str) -> DataFrame:
    """Write the feature table to ``output/features``, partitioned by split, and return it.

    Also writes the ``county_code`` and ``state_code`` encoding tables, ``quarantine`` with the rejected rows, and
    ``repeated_census`` with the duplicate county-year keys, whose degree shares are null in the feature table.
    """
    panel_df = materialize(parse_panel_rows(panel))
    shares_df = compute_degree_shares(census)
    is_missing_key = (
        PANEL_CSV_LAYOUT.value("cfips").isNull()
        | PANEL_CSV_LAYOUT.value("month_start").isNull()
    )
    rejected_df = PANEL_CSV_LAYOUT.rejects(
        panel, F.when(is_missing_key, "no county or date")
    )
    table_builders = {
        "county_code": lambda: build_encoding_table(panel_df, "cfips", "county_code"),
        "state_code": lambda: build_encoding_table(panel_df, "state", "state_code"),
        "repeated_census": lambda: find_duplicate_keys(
            shares_df.dropna(subset="cfips"), ["cfips", "year"]
        ),
        "quarantine": lambda: rejected_df.unionByName(
            CENSUS_CSV_LAYOUT.rejects(census)
        ),
    }
    county_codes, state_codes, duplicate_keys, _ = run_in_parallel(
        panel.sparkSession,
        lambda name: store(table_builders[name](), f"{output}/{name}"),
        table_builders,
    )
    if not duplicate_keys.isEmpty():
        logger.warning(
            "some census county-years are not unique; see %s/repeated_census", output
        )

    split_df = split_by_time(panel_df, "month_start").withColumns(
        {
            "year": F.year("month_start"),
            "time_scaled": min_max_scale(F.unix_date("month_start"), panel_df),
        }
    )
    encoded_df = look_up(
        enrich(split_df, shares_df, ["cfips", "year"]),
        county_codes,
        ["cfips"],
        keys_from=panel_df,
    )
    features = look_up(
        encoded_df, state_codes, ["state"], "left", keys_from=panel_df
    ).select(
        "cfips",
        "month_start",
        "density",
        "county_code",
        "state_code",
        "time_scaled",
        "pct_bachelors",
        "pct_graduate",
        "split",
    )
    return store(features, f"{output}/features", ["split"])


def county_panel_features(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Prepare the ``panel`` bucket for training: label encoding, scaled time, census shares and two holdout months."""
    panel, census = (
        bucket_objects(spark, source, bucket, "*.csv") for bucket in ("panel", "census")
    )
    return build_panel_features(
        panel, census, output or new_workspace(spark, "panel_features")
    )
