"""Transaction payload codecs: binary to text, permissive JSON parse, JSON encode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import TRANSACTION_SCHEMA, TXN_FIELDS

# Options for the permissive parse: NaN / Infinity texts become doubles, other
# quoted numbers stay null, and a broken field never nulls its neighbours.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def decode_utf8(binary: Column) -> Column:
    """Binary payload to UTF-8 text, byte for byte; null stays null."""
    return binary.cast("string")


def parse_payload(text: Column) -> Column:
    """Permissive parse of one JSON object into the eight-field struct.

    Missing, null, mistyped or differently-cased fields give null; extra fields
    are ignored; arrays and other non-objects give all-null fields.
    """
    return F.from_json(text, TRANSACTION_SCHEMA, JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.json_object_keys(text).isNotNull()


def encode_payload(*, pin_default: str | None = None) -> Column:
    """The eight wire fields as one JSON object; eventTime is not sent."""
    fields = []
    for name in TXN_FIELDS:
        col = F.col(name)
        if name == "pinStatus" and pin_default is not None:
            col = F.coalesce(col, F.lit(pin_default))
        fields.append(col.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
