"""Extract the main text of web pages using a site style tree.

The pages of each host are merged into one tree. Template boilerplate has the same structure and text on many pages,
whereas authored content varies. Two entropies measure this for every node, and low-importance branches are pruned from
each page. Link text and anything marked up as a menu, advert, comment or similar has zero importance however much it
varies. This rule also covers hosts with too few pages to compare.

The tree is a table with one row per node, built by aggregation, so a host with most of the pages does not cause task
skew. Pruning is decided once per layout, and the pages are shuffled only if the layout table is too large to
broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import fields
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.numbers import ratio
from lakewright.llm.batches import bounded_slices, limit_arrow_batch_size
from lakewright.llm.columns import text_or_empty
from lakewright.llm.page_outline import Branch, Node, Outline, select_content_nodes
from lakewright.operators.joins import look_up
from lakewright.sources.workspace import materialize

# Pseudocount added to a node's page count to smooth its entropies, since two or three matching pages are weak evidence.
PRIOR_PAGE_COUNT = 2

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*)"
_NODE_SCHEMA = (
    "struct<node:bigint,parent:int,holder:bigint,tag:string,label:string,role:string,style:bigint,"
    "elements:bigint,chars:bigint,linked:bigint,phrases:array<bigint>>"
)
_SIZE_COLUMNS = ("elements", "chars", "linked")
_STRUCTURE_COLUMNS = ("parent", "tag", "label", "role")
_METRIC_COLUMNS = (
    "styles",
    "presentation",
    "content",
    "chars",
    "held_chars",
    "held_information",
)


def _map_outline(
    pages: DataFrame, extract_fields: Callable[[Outline], tuple], schema: str
) -> Column:
    """Return a struct column built by applying ``extract_fields`` to each page's outline."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def parse_pages(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, htmls in batches:
            for chunk in bounded_slices(htmls):
                outlines = map(
                    Outline, hosts[chunk].to_pylist(), htmls[chunk].to_pylist()
                )
                yield pa.array(list(map(extract_fields, outlines)), arrow_type)

    limit_arrow_batch_size(pages.sparkSession)
    return arrow_function(parse_pages, schema)(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), text_or_empty("html")
    )


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``layout``, ``gist`` and ``nodes``, without any of its text."""
    to_tuple = attrgetter(*(field.name for field in fields(Node)))
    schema = f"struct<layout:bigint,gist:bigint,nodes:array<{_NODE_SCHEMA}>>"
    outline = _map_outline(
        pages,
        lambda page: (page.layout, page.gist, list(map(to_tuple, page.nodes))),
        schema,
    )
    return pages.select(outline.alias("outline")).select("outline.*")


def merge_outlines(outlines: DataFrame) -> DataFrame:
    """Build the style trees of all hosts, with one row per ``node``. Duplicate articles count once in ``pages``.

    * ``presentation`` is the entropy of the node's ``styles``, the sequences of child types it appears with.
    * ``content`` is 1 minus the mean entropy of its phrases across pages, times the fraction of its text outside links.
    * ``chars`` is the mean length of its own text per page.
    * ``held_chars`` is the mean length of the prose per container element; ``held_information`` weights it by content.
    """
    deduplicated = outlines.groupBy("layout", "gist").agg(
        F.min_by("nodes", F.xxhash64("nodes")).alias("nodes")
    )
    is_style = F.col("is_style")
    count = F.col("count")
    features = (
        deduplicated.select(F.inline("nodes"))
        .select(
            "node",
            "holder",
            *_SIZE_COLUMNS,
            F.posexplode(F.array_prepend("phrases", F.col("style"))),
        )
        .withColumn("is_style", F.col("pos") == 0)
        .groupBy("node", "holder", "is_style", F.col("col").alias("feature"))
        .agg(
            F.count("*").alias("count"),
            *(
                F.sum(F.when(is_style, F.col(name))).alias(name)
                for name in _SIZE_COLUMNS
            ),
        )
    )

    def mean_log_count(condition: Column) -> Column:
        return ratio(
            F.sum(F.when(condition, count * F.log(count))),
            F.sum(F.when(condition, count)),
        )

    page_count = F.sum(F.when(is_style, count))
    max_entropy = F.log(page_count + PRIOR_PAGE_COUNT)
    non_link = 1 - ratio(F.sum("linked"), F.sum("chars"))
    nodes = materialize(
        features.groupBy("node", "holder").agg(
            page_count.alias("pages"),
            F.sum("elements").alias("elements"),
            F.count_if(is_style).alias("styles"),
            F.round(
                (F.log(page_count) - mean_log_count(is_style)) / max_entropy, 9
            ).alias("presentation"),
            F.round(
                F.coalesce(
                    (1 - mean_log_count(~is_style) / max_entropy) * non_link, F.lit(0.0)
                ),
                9,
            ).alias("content"),
            (F.sum("chars") / page_count).alias("chars"),
        )
    )
    total_chars = F.col("chars") * F.col("pages")
    totals = nodes.groupBy(F.col("holder").alias("node")).agg(
        F.sum(total_chars).alias("held_chars"),
        F.sum(total_chars * F.col("content")).alias("held_information"),
    )
    means = {
        name: F.round(F.coalesce(F.col(name) / F.col("elements"), F.lit(0.0)), 3)
        for name in totals.columns[1:]
    }
    return (
        nodes.join(totals, "node", "left")
        .withColumns(means)
        .select("node", "pages", *_METRIC_COLUMNS)
    )


def prune_layouts(outlines: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the indices of the ``kept`` nodes per ``layout``. Each group is bounded by the node count of one page."""

    def prune(layouts: pa.Array) -> pa.Array:
        kept_indices = (
            select_content_nodes([Branch(**branch) for branch in layout.as_py()])
            for layout in layouts
        )
        return pa.array(kept_indices, pa.list_(pa.int32()))

    nodes = outlines.select(
        "layout", F.posexplode("nodes").alias("place", "each")
    ).select("layout", "place", "each.*")
    distinct_nodes = materialize(
        nodes.select("layout", "place", "node", *_STRUCTURE_COLUMNS).distinct()
    )
    branches = F.array_sort(
        F.collect_list(F.struct("place", *_STRUCTURE_COLUMNS, *_METRIC_COLUMNS))
    ).alias("branches")
    layouts = look_up(distinct_nodes, tree, ["node"]).groupBy("layout").agg(branches)
    return layouts.select(
        "layout", arrow_function(prune, "array<int>")("branches").alias("kept")
    )


def extract_main_text(pages: DataFrame, pages_per_task: int = 20_000) -> DataFrame:
    """Replace each page's ``html`` with ``text``: its retained blocks, in order, joined by a single space.

    Pages need a ``url`` column. A page whose url is null or has no host is treated as its own site. Character
    references are decoded, and whitespace within a block is collapsed to one space. The text is empty if the html is
    null or no block is retained. Duplicate rows are preserved and get the same text. Ties between article candidates
    go to the first one. Ids are not used.
    """
    outlines = materialize(outline_pages(pages))
    layouts = materialize(
        prune_layouts(outlines, materialize(merge_outlines(outlines)))
    )
    schema = "struct<layout:bigint,blocks:array<struct<place:int,text:string>>>"
    parsed = _map_outline(pages, lambda page: (page.layout, page.blocks), schema).alias(
        "parsed"
    )
    blocks = pages.select(
        F.struct("*").dropFields("html").alias("page"), parsed
    ).select("page", "parsed.*")
    joined = look_up(
        blocks,
        layouts,
        ["layout"],
        "left",
        keys_from=outlines,
        task_rows=pages_per_task,
    )
    text = F.concat_ws(
        " ",
        F.filter("blocks", lambda block: F.array_contains("kept", block["place"]))[
            "text"
        ],
    )
    return joined.select(F.col("page").withField("text", text).alias("page")).select(
        "page.*"
    )
