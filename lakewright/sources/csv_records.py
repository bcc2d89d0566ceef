"""Reassemble multiline CSV records in parallel, without reading each file sequentially.

Spark's built-in reader assigns a multiline file to a single task, because a block cannot tell whether it starts inside
a quoted field. Here each block is evaluated for both possible entry states. A summary row per block then resolves the
actual state, and the lines of each multiline record are merged, even across block boundaries. No task holds more than
one block or one record.

Each line is modeled as a state transition: ``from_outside`` and ``from_inside`` say whether it ends inside quotes when
it starts outside or inside them. Unlike counting quotes, this handles stray quotes in unquoted fields and recovers
after an unclosed field.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakewright.sources.workspace import materialize

_STARTS_IN_QUOTES = {"from_outside": False, "from_inside": True}


def _cumulative_window(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``from_outside`` and ``from_inside`` with the cumulative quote state through that row.

    A row preserves the state, flips it, or resets it to a constant, so only the flips since the last reset matter.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    flipped = F.col("flipped")
    parity_df = df.withColumn(
        "flipped",
        F.count_if(outside & ~inside).over(_cumulative_window(window)) % 2 == 1,
    )
    baseline = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(_cumulative_window(window))
    end_states = {
        name: F.coalesce(baseline, F.lit(start)) != flipped
        for name, start in _STARTS_IN_QUOTES.items()
    }
    return parity_df.withColumns(end_states).drop("flipped")


def _select_by_entry_state(prefix: str = "") -> Column:
    """Select the prefixed ``from_inside`` or ``from_outside`` column, according to the block's actual entry state."""
    return F.when(F.col("enters_inside"), F.col(f"{prefix}from_inside")).otherwise(
        F.col(f"{prefix}from_outside")
    )


def _trace_quote_states(lines_df: DataFrame, open_quote_pattern: str) -> DataFrame:
    """For both entry states, add each line's quote state and its record's first ``row`` (null if in a prior block)."""
    window = Window.partitionBy("file", "block").orderBy("row")
    line_by_state = {
        "from_outside": F.col("line"),
        "from_inside": F.concat(F.lit('"'), "line"),
    }
    transitions_df = lines_df.withColumns(
        {name: text.rlike(open_quote_pattern) for name, text in line_by_state.items()}
    )
    record_starts = {
        f"head_{name}": F.when(~F.lag(name, 1, start).over(window), F.col("row"))
        for name, start in _STARTS_IN_QUOTES.items()
    }
    states_df = _accumulate_quote_state(transitions_df, window).withColumns(
        record_starts
    )
    return states_df.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(_cumulative_window(window))
            for name in record_starts
        }
    )


def _resolve_block_entry_states(states_df: DataFrame) -> DataFrame:
    """Return each block's entry state (``enters_inside``) and its continued record's first row (``earlier_head``)."""
    window = Window.partitionBy("file").orderBy("block")
    summary = F.struct(
        *_STARTS_IN_QUOTES, *(f"head_{name}" for name in _STARTS_IN_QUOTES)
    )
    end_states_df = (
        states_df.groupBy("file", "block")
        .agg(F.max_by(summary, "row").alias("end"))
        .select("file", "block", "end.*")
    )
    blocks_df = _accumulate_quote_state(end_states_df, window).withColumn(
        "enters_inside", F.lag("from_outside", 1, False).over(window)
    )
    prev_record_start = F.last(_select_by_entry_state("head_"), ignorenulls=True).over(
        _cumulative_window(window, -1)
    )
    return blocks_df.select(
        "file", "block", "enters_inside", prev_record_start.alias("earlier_head")
    )


def merge_multiline_records(
    lines_df: DataFrame, open_quote_pattern: str, max_bytes: int
) -> DataFrame:
    """Merge the text of each multiline record into its first ``line``, and set its continuation lines to null.

    ``open_quote_pattern`` matches a line that ends inside a quoted field. Records over ``max_bytes`` are left unmerged
    and their lines are flagged ``is_too_long``, so an unclosed quote cannot pull the rest of a file into one task.
    """
    states_df = materialize(_trace_quote_states(lines_df, open_quote_pattern))
    resolved_df = (
        states_df.join(
            materialize(_resolve_block_entry_states(states_df)), ["file", "block"]
        )
        .withColumn("head", F.coalesce(_select_by_entry_state("head_"), "earlier_head"))
        .withColumn(
            "is_part", (F.col("head") != F.col("row")) | _select_by_entry_state()
        )
    )
    parts_df = resolved_df.filter("is_part").select(*lines_df.columns, "head")
    size = F.sum(F.octet_length("line") + F.octet_length("ending"))
    oversized_df = materialize(
        parts_df.groupBy("head")
        .agg((size > max_bytes).alias("is_too_long"))
        .filter("is_too_long")
    )

    sorted_parts = F.sort_array(
        F.collect_list(F.struct("block", "row", "is_text", "line", "ending"))
    )
    records_df = (
        parts_df.join(oversized_df, "head", "left_anti")
        .groupBy("file", "head")
        .agg(sorted_parts.alias("parts"))
    )
    last_index = F.array_size("parts") - 1
    texts = F.transform(
        "parts",
        lambda part, i: F.concat(
            part.line, F.when(i < last_index, part.ending).otherwise("")
        ),
    )
    first_line = (
        F.get("parts", 0)
        .withField("line", F.array_join(texts, ""))
        .withField("is_text", F.array_min("parts.is_text"))
    )
    continuations = F.transform(
        F.slice("parts", 2, last_index),
        lambda part: part.withField("line", F.lit(None).cast("string")),
    )
    merged_df = records_df.select(
        "file", F.inline(F.array_prepend(continuations, first_line))
    )
    complete_df = (
        resolved_df.filter(~F.col("is_part"))
        .select(*lines_df.columns)
        .unionByName(merged_df)
    )
    return complete_df.withColumn("is_too_long", F.lit(False)).unionByName(
        parts_df.join(oversized_df, "head").drop("head")
    )
