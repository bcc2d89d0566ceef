"""Ingest daily weather observations from gzipped tar archives containing one CSV file per station."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import once
from lakewright.functions.parsing import parse_date, parse_finite
from lakewright.operators.joins import filter_new_rows
from lakewright.operators.layout import repartition_for_write, spread
from lakewright.sources.archives import extract_tar_members
from lakewright.sources.catalog import Namespace
from lakewright.sources.formats import LOSSLESS_CSV_OPTIONS
from lakewright.sources.objects import bucket_objects, object_text, explode_lines
from lakewright.sources.workspace import materialize

logger = logging.getLogger(__name__)

# The fields of a station file, in order.
STATION_FILE_FIELDS = """
    station date latitude longitude elevation name temp temp_attributes dewp dewp_attributes slp slp_attributes
    stp stp_attributes visib visib_attributes wdsp wdsp_attributes mxspd gust max max_attributes min min_attributes
    prcp prcp_attributes sndp frshtt""".split()

OBSERVATION_COLUMNS = [
    "station",
    "obs_time",
    "latitude",
    "longitude",
    "station_name",
    "temp",
]

# Duplicate lines are preserved, so lineage is the only key that distinguishes already loaded rows from new ones.
_LINEAGE_COLUMNS = ["archive", "member_no", "line_no"]
_LINEAGE_SCHEMA = "archive string, member_no int, line_no int"
OBSERVATION_SCHEMA = f"""
    station string, obs_time timestamp_ntz, latitude double, longitude double, station_name string, temp double,
    {_LINEAGE_SCHEMA}"""
QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, problem string, line string"


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the non-header lines of each archive member into observations, setting ``problem`` on invalid rows.

    An archive that cannot be fully read, or a member that is not UTF-8, produces only a single error row.
    Only extraction runs in Python; lines are split and parsed in the JVM.
    """
    members = extract_tar_members(
        spread(archives.select("object_name", "content"))
    ).withColumn("text", object_text())
    lines = explode_lines(
        members,
        F.coalesce("text", F.lit("\n\n")),
        F.col("object_name").alias("archive"),
        F.coalesce("position", F.lit(-1)).alias("member_no"),
        F.coalesce("error", F.when(F.col("text").isNull(), "not UTF-8 text")).alias(
            "error"
        ),
    ).filter(F.col("line_no") > 1)
    csv_schema = ", ".join(
        f"`{name}` string" for name in [*STATION_FILE_FIELDS, "misfit"]
    )
    fields = F.from_csv(
        "line",
        csv_schema,
        LOSSLESS_CSV_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )
    is_malformed = (F.trim("line") == "") | F.col("fields.misfit").isNotNull()
    return lines.withColumn("fields", once(fields)).select(
        "fields.station",
        parse_date(F.col("fields.date")).cast("timestamp_ntz").alias("obs_time"),
        parse_finite(F.col("fields.latitude")).alias("latitude"),
        parse_finite(F.col("fields.longitude")).alias("longitude"),
        F.col("fields.name").alias("station_name"),
        parse_finite(F.col("fields.temp")).alias("temp"),
        *_LINEAGE_COLUMNS,
        F.coalesce(
            "error", F.when(is_malformed, f"expected {len(STATION_FILE_FIELDS)} fields")
        ).alias("problem"),
        F.col("fields.misfit").alias("line"),
    )


def load_archives(archives: DataFrame, namespace: Namespace, table: str) -> None:
    """Incrementally load new archives into a table partitioned by station.

    Unreadable archives and rejected lines are quarantined in ``TABLE_problems``. ``TABLE_archives`` records completed
    archives and is written last. After an interruption, incomplete archives are reread and only their missing rows are
    appended.
    """
    quarantine_table = f"{table}_problems"
    manifest_table = f"{table}_archives"
    namespace.create(table, OBSERVATION_SCHEMA, ["station"])
    namespace.create(quarantine_table, QUARANTINE_SCHEMA)
    namespace.create(manifest_table, "object_name string")

    pending_archives = filter_new_rows(
        archives, namespace.read(manifest_table), ["object_name"]
    )
    parsed_df = materialize(parse_archives(pending_archives))
    readable_archives = (
        parsed_df.filter(F.col("member_no") >= 0).select("archive").distinct()
    )
    already_loaded_df = namespace.read(table).join(readable_archives, "archive")
    observations = filter_new_rows(
        parsed_df.filter(F.col("problem").isNull()), already_loaded_df, _LINEAGE_COLUMNS
    )
    rejected_df = parsed_df.filter(F.col("problem").isNotNull())

    namespace.append(table, repartition_for_write(observations, ["station"]))
    namespace.append(
        quarantine_table,
        filter_new_rows(
            rejected_df, namespace.read(quarantine_table), _LINEAGE_COLUMNS
        ),
    )
    namespace.append(manifest_table, readable_archives.toDF("object_name"))
    if rejected_count := rejected_df.count():
        logger.warning(
            "%d archives or lines were not loaded; see %s",
            rejected_count,
            namespace.qualified(quarantine_table),
        )


def weather_archive_load(
    spark: SparkSession,
    source: str,
    *,
    namespace: Namespace | None = None,
    table: str = "observations",
) -> DataFrame:
    """Load the archives in the ``weather`` bucket and return the table. The load is idempotent."""
    namespace = namespace or Namespace.scratch(spark, "weather")
    load_archives(
        bucket_objects(spark, source, "weather", "*.tar.gz"), namespace, table
    )
    return namespace.read(table).select(*OBSERVATION_COLUMNS)


def compute_yearly_means(
    observations: DataFrame, station: str | None = None
) -> DataFrame:
    """Return the observation count, temperature reading count and mean temperature per station and year.

    When run on the loaded table, passing ``station`` prunes the scan to that station's partition.
    """
    dated_df = observations.filter(F.col("obs_time").isNotNull())
    filtered_df = (
        dated_df if station is None else dated_df.filter(F.col("station") == station)
    )
    return filtered_df.groupBy("station", F.year("obs_time").alias("obs_year")).agg(
        F.count("*").alias("observations"),
        F.count("temp").alias("readings"),
        F.avg("temp").alias("mean_temp"),
    )


def weather_yearly_means(
    spark: SparkSession, source: str, *, station: str | None = None
) -> DataFrame:
    """Compute the mean temperature per station and year directly from the archives in the ``weather`` bucket."""
    parsed_df = parse_archives(bucket_objects(spark, source, "weather", "*.tar.gz"))
    return compute_yearly_means(parsed_df.filter(F.col("problem").isNull()), station)
