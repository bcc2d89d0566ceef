"""Loss and timing metrics aggregated from training run logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import remove_suffix
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.objects import bucket_objects, metadata_field

BATCH_LOG_FILE = CsvLayout(
    {
        "epoch": "int",
        "batch": "int",
        "samples": "double",
        "loss": "double",
        "compute_s": "double",
        "wall_s": "double",
    }
)


def training_run_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate batches, samples, mean loss, compute time and I/O wait time per run and epoch in the ``runs`` bucket.

    Each run's learning rate and batch size are read from its object metadata.
    """
    run_name = remove_suffix(F.col("object_name"), ".csv").alias("run_name")
    return (
        BATCH_LOG_FILE.records(
            bucket_objects(spark, source, "runs", "*.csv"), "metadata"
        )
        .filter(F.col("epoch").isNotNull())
        .groupBy(run_name, "epoch", "metadata")
        .agg(
            F.count("*").alias("batches"),
            F.sum("samples").try_cast("bigint").alias("samples"),
            F.avg("loss").alias("mean_loss"),
            F.sum("compute_s").alias("compute_s"),
            (F.sum("wall_s") - F.sum("compute_s")).alias("io_s"),
        )
        .withColumns({name: metadata_field(name) for name in ("lr", "batch_size")})
        .drop("metadata")
    )
