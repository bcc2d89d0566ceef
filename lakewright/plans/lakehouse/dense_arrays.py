"""Store dense arrays as one row per element, so that a slice can be read without scanning whole arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.sources.commits import CommittedTable
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace


def write_cells(
    arrays: DataFrame, key: str, array_col: str, root: str, tile_width: int = 16
) -> None:
    """Overwrite the table at ``root`` with the exploded arrays, partitioned into tiles of ``tile_width`` positions."""
    cells = arrays.select(key, F.posexplode(array_col).alias("position", "value"))
    tiled_cells = cells.withColumn("tile", F.floor(F.col("position") / tile_width))
    CommittedTable(arrays.sparkSession, root).replace(
        tiled_cells, ["tile"], key=key, tile_width=tile_width
    )


def read_slice(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """Read positions ``first`` to ``last``, in order, of every array that overlaps them. Other tiles are pruned."""
    table = CommittedTable(spark, root)
    commit = table.get()
    tile_width = commit.facts["tile_width"]
    sorted_cells = F.sort_array(F.collect_list(F.struct("position", "value")))
    return (
        table.read(commit.number)
        .filter(
            F.col("tile").between(first // tile_width, last // tile_width)
            & F.col("position").between(first, last)
        )
        .groupBy(commit.facts["key"])
        .agg(
            F.count("*").cast("int").alias("cell_count"),
            sorted_cells["value"].alias("slice_values"),
        )
    )


def dense_array_store(
    spark: SparkSession,
    source: str,
    *,
    first: int = 16,
    last: int = 47,
    output: str | None = None
) -> DataFrame:
    """Store the embeddings as cells and read back one slice of each."""
    output = output or new_workspace(spark, "dense_arrays")
    write_cells(load_table(spark, source, "embeddings"), "vec_id", "embedding", output)
    return read_slice(spark, output, first, last)
