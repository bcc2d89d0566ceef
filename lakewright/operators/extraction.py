"""Text extraction from stored documents, dispatched by file extension."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.markup import html_to_text
from lakewright.functions.numbers import first_match
from lakewright.sources.objects import object_text

Extractors = Mapping[str, Callable[[bytes], str]]

NO_EXTRACTORS: Extractors = MappingProxyType({})
BUILT_IN_EXTENSIONS = (".txt", ".json", ".html")


def _run_custom_extractor(
    extension: Column, content: Column, extractors: Extractors
) -> Column:
    """Apply the custom extractor for each object's extension, returning null if it raises."""
    extractors = dict(extractors)

    def extract_one(ext: str | None, body: bytes | None) -> str | None:
        try:
            return None if body is None else extractors[ext](body)
        except Exception:
            return None

    def extract_batch(extensions: pa.Array, bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_one, extensions.to_pylist(), bodies.to_pylist()), pa.string()
        )

    return arrow_function(extract_batch, "string")(extension, content)


def extract_text(
    objects_df: DataFrame, extractors: Extractors = NO_EXTRACTORS
) -> DataFrame:
    """Add each object's ``text`` and a ``status``: ok, missing, unsupported, undecodable, or failed.

    Plain text and JSON are passed through unchanged, and HTML is reduced to its visible text. ``extractors`` adds or
    overrides formats by extension, such as ``.pdf``. If one raises, the object is marked failed and the job continues.
    """
    object_name = F.col("object_name")
    extension = F.col("_ending")
    has_custom_extractor = extension.isin(list(extractors))
    temp_cols = {
        "_page": html_to_text(F.when(extension == ".html", object_text())),
        "_supplied": F.lit(None),
    }
    if extractors:
        temp_cols["_supplied"] = _run_custom_extractor(
            extension, F.when(has_custom_extractor, F.col("content")), extractors
        )
    text = first_match(
        [
            (has_custom_extractor, F.col("_supplied")),
            (extension == ".html", F.col("_page")),
            (extension.isNotNull(), object_text()),
        ]
    )
    status = first_match(
        [
            (F.col("content").isNull(), "missing"),
            (extension.isNull(), "unsupported"),
            (F.col("text").isNotNull(), "ok"),
            (has_custom_extractor, "failed"),
        ],
        "undecodable",
    )
    extension_cases = [
        (object_name.endswith(ext), ext) for ext in (*extractors, *BUILT_IN_EXTENSIONS)
    ]
    return (
        objects_df.withColumn("_ending", first_match(extension_cases))
        .withColumns(temp_cols)
        .withColumn("text", text)
        .withColumn("status", status)
        .drop("_ending", *temp_cols)
    )
