"""PII redaction for DataFrames and JSON documents."""

import json
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function

CARD_FIELD = "credit_card_number"
MASKED_FIELD = "cc_last_four_digits"

_SEPARATORS = re.compile(r"[\s,:]*")


def scrub_columns(df: DataFrame, replacements: Mapping[str, object]) -> DataFrame:
    """Overwrite the given columns with constants in every row, including nulls. Other columns are unchanged.

    A missing column raises ``ValueError``, since its data may be present under another name and would leak unscrubbed.
    """
    if missing_cols := sorted(set(replacements) - set(df.columns)):
        raise ValueError(f"the records have no columns {missing_cols} to scrub")
    return df.withColumns({name: F.lit(value) for name, value in replacements.items()})


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _iter_masked_transactions(
    document: str, decoder: json.JSONDecoder
) -> Iterator[str]:
    """Yield the masked JSON text of each transaction in a valid document.

    The decoder only scans keys and values, so unmasked fields are copied from the source rather than re-serialized.
    """

    def skip_separators(pos: int) -> int:
        return _SEPARATORS.match(document, pos).end()

    pos = document.find("{")
    while pos >= 0:
        fields, pos = [], skip_separators(pos + 1)
        while document[pos] != "}":
            key, end = decoder.raw_decode(document, pos)
            value, end = decoder.raw_decode(document, skip_separators(end))
            if key == CARD_FIELD:
                fields.append(
                    (
                        key,
                        f'"{MASKED_FIELD}":{json.dumps(value[-4:] if isinstance(value, str) else None)}',
                    )
                )
            else:
                fields.append((key, document[pos:end]))
            pos = skip_separators(end)
        has_card = any(key == CARD_FIELD for key, _ in fields)
        yield "{" + ",".join(
            text for key, text in fields if not (has_card and key == MASKED_FIELD)
        ) + "}"
        pos = document.find("{", pos)


def mask_cards(document: Column) -> Column:
    """Mask the card numbers in a JSON transaction object or array of objects, keeping the last four characters.

    Other fields are copied verbatim, regardless of size or precision. Duplicate card keys are each masked, and a card
    value that is neither a string nor a number becomes null. Returns a struct with either the masked ``document``,
    always a JSON array, or the failure ``reason`` for any other input. The reason never includes input data.
    """

    def mask_batch(documents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
            object_hook=lambda _: dict,
        )

        def mask_document(text: str | None) -> tuple[str | None, str | None]:
            if text is None:
                return None, "no text"
            try:
                structure = decoder.decode(text)
                if not all(
                    item is dict
                    for item in (
                        structure if isinstance(structure, list) else [structure]
                    )
                ):
                    return None, "not made of objects"
                return (
                    "[" + ",".join(_iter_masked_transactions(text, decoder)) + "]",
                    None,
                )
            except ValueError:
                return None, "invalid JSON"
            except RecursionError:
                return None, "nested too deeply"

        result_type = pa.struct({"document": documents.type, "reason": documents.type})
        return pa.array(map(mask_document, documents.to_pylist()), result_type)

    return arrow_function(mask_batch, "document string, reason string")(document)
