"""Read and write message topics, backed by Kafka or by a ``trip_topic`` table that emulates a Kafka topic.

In both cases, messages have the columns topic_partition, msg_offset, msg_ts, msg_key and msg_value. Kafka requires
Spark's ``spark-sql-kafka`` package.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.joins import filter_new_rows
from lakewright.operators.layout import with_size_statistics
from lakewright.operators.ordering import with_row_number
from lakewright.sources import files


def kafka_to_messages(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets, skipping expired offsets and reading on all cores."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": False,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return kafka_to_messages(spark.readStream.format("kafka").options(**options).load())


def publish_to_kafka(payloads: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish each ``msg_value`` to a Kafka topic with at-least-once delivery."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    payloads.select(F.col("msg_value").alias("value")).write.format("kafka").options(
        **options
    ).save()


def publish_to_folder(
    payloads: DataFrame, key_cols: list[str], topic_dir: str, num_partitions: int
) -> DataFrame:
    """Append each ``msg_value`` to a directory-backed topic and return all messages in the topic.

    ``key_cols`` identify each payload and are stored with it, so republishing appends only new messages. Offsets are
    contiguous within each topic partition and are assigned without shuffling a whole partition to a single task.
    """
    spark = payloads.sparkSession
    incoming_df = payloads.withColumns(
        {
            "topic_partition": F.pmod(
                F.xxhash64(*key_cols), F.lit(num_partitions)
            ).cast("int"),
            "msg_offset": F.lit(0).cast("bigint"),
            "msg_ts": F.localtimestamp(),
            "msg_key": F.lit(None).cast("binary"),
        }
    )
    files.make_folder(spark, topic_dir)
    published_df = spark.read.schema(incoming_df.schema).parquet(topic_dir)
    next_offsets = published_df.groupBy("topic_partition").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )
    (
        with_row_number(
            filter_new_rows(incoming_df, published_df, key_cols),
            key_cols,
            ["topic_partition"],
        )
        .join(with_size_statistics(next_offsets), "topic_partition", "left")
        .withColumn(
            "msg_offset", F.col("position") + F.coalesce("next_offset", F.lit(0))
        )
        .select(*incoming_df.columns)
        .write.parquet(topic_dir, "append")
    )
    return spark.read.schema(incoming_df.schema).parquet(topic_dir)
