"""Strict CSV and JSON parsers.

Spark's built-in readers are permissive: they repair stray quotes and ignore trailing text after a JSON value.
Loads need to detect malformed input, so these expressions return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.planning import let

# A line never contains line breaks, so these are safe sentinels for a field boundary and a misplaced quote.
_FIELD_SEPARATOR = "\n"
_MALFORMED_MARKER = "\r"


def parse_csv_line(line: Column) -> Column:
    """Parse a single-line RFC 4180 record into unquoted fields; null if the line is malformed.

    Splitting on quotes yields alternating unquoted and quoted segments. Only commas in unquoted segments
    delimit fields, and an empty unquoted segment represents an escaped (doubled) quote.
    """

    def unquote(segment: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, segment)
            .when(segment == "", '"')
            .when(
                segment.startswith(",") & segment.endswith(","),
                F.replace(segment, F.lit(","), F.lit(_FIELD_SEPARATOR)),
            )
            .otherwise(_MALFORMED_MARKER)
        )

    def split_fields(text: Column) -> Column:
        fields = let(
            F.split(text, _FIELD_SEPARATOR),
            lambda padded: F.slice(padded, 2, F.size(padded) - 2),
        )
        return F.when(
            text.endswith(_FIELD_SEPARATOR) & ~text.contains(_MALFORMED_MARKER), fields
        )

    segments = F.split(F.concat(F.lit(","), line, F.lit(",")), '"')
    return let(F.array_join(F.transform(segments, unquote), ""), split_fields)


def parse_json_document(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value."""
    # Parse inside both wrappers: trailing text can be valid in an array or in an object, but never in both.
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}")))
    return F.when(
        as_element.isNotNull(), F.try_variant_get(as_member, "$.document", "variant")
    )


def extract_json_number(value: Column) -> Column:
    """Cast a variant to a double if it is a JSON number; null for strings, booleans and other types."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
