"""Sanitized copies of raw data with PII scrubbed or masked."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.parsing import extract_json_fields, parse_whole
from lakewright.operators.layout import spread
from lakewright.operators.privacy import MASKED_FIELD, mask_cards, scrub_columns
from lakewright.sources.commits import store
from lakewright.sources.objects import bucket_objects, object_text, put_objects
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace

# Replacement value for each PII column.
SCRUBBED_VALUES = {
    "full_name": "Scrubbed Name",
    "email": "scrubbed_email@example.com",
    "address": "Scrubbed Address",
    "phone_number": "Scrubbed Phone",
    "ssn": "Scrubbed SSN",
}


def shopper_pii_scrub(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    replacements: Mapping[str, str] = SCRUBBED_VALUES,
) -> DataFrame:
    """Write a copy of the ``shoppers`` table with its PII columns scrubbed. Reruns overwrite the copy."""
    scrubbed_df = scrub_columns(load_table(spark, source, "shoppers"), replacements)
    return store(scrubbed_df, output or new_workspace(spark, "clean_shoppers"))


def mask_card_documents(objects: DataFrame, output: str) -> DataFrame:
    """Write a masked copy of each JSON transaction document to ``output/objects``.

    A document that is invalid JSON or does not consist of JSON objects is withheld entirely, since it could contain a
    card number anywhere. Returns the manifest stored at ``output/manifest``, which lists each ``object_name`` with its
    masked ``document``. Withheld documents have ``withheld`` set, a ``reason``, and no content.
    """
    raw_df = spread(objects.select("object_name", "content"))
    masked_df = raw_df.select(
        "object_name", mask_cards(object_text()).alias("masked")
    ).select("object_name", "masked.*")
    written_df = put_objects(masked_df, f"{output}/objects", "object_name", "document")
    return store(
        written_df.withColumn("withheld", F.col("document").isNull()),
        f"{output}/manifest",
    )


def card_masking(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Mask the card numbers in the ``cards`` bucket and return one row per transaction in the masked documents."""
    manifest_df = mask_card_documents(
        bucket_objects(spark, source, "cards", "*.json"),
        output or new_workspace(spark, "masked_cards"),
    )
    records = extract_json_fields(F.col("document"), "array<map<string,string>>")
    transactions = F.posexplode(records).alias("position", "fields")

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    return manifest_df.select("object_name", transactions).select(
        "object_name",
        "position",
        parse_whole(get_field("transaction_id")).alias("transaction_id"),
        get_field("amount").try_cast("double").alias("amount"),
        get_field("currency").alias("currency"),
        get_field("timestamp").alias("txn_time"),
        get_field(MASKED_FIELD).alias(MASKED_FIELD),
        F.size("fields").alias("field_count"),
    )
