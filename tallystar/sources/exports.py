"""Parse CSV export lines into records, mapping columns by each export's own header.

Spark's CSV reader applies one header to all files in a read, which silently misaligns columns when
exports differ in layout. This module instead keeps the headers in a small table that is joined to the lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.planning import prevent_inlining, constant_array, let
from tallystar.functions.text_formats import parse_csv_line
from tallystar.questionnaire import ID_HEADER, REQUIRED_ANSWERS, REQUIRED_HEADERS

EXPORT_PREFIX = "raw-data/"
EXPORT_SUFFIX = ".csv"
AUDIT_COLUMNS = (
    "object_key",
    "status",
    "absent_headers",
    "repeated_headers",
    "other_headers",
)


def is_export(object_key: Column, prefix: str = EXPORT_PREFIX) -> Column:
    """Return whether an object key in the landing bucket has the export prefix and suffix."""
    return object_key.rlike(
        rf"(?s)\A(?={re.escape(prefix)}).*{re.escape(EXPORT_SUFFIX)}\z"
    )


def audit_headers(headers_df: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Validate each file's ``object_key`` and ``header`` line.

    Adds the audit columns and the layout that :func:`parse_lines` needs: the header's ``width`` and the
    1-based ``positions`` of the required headers.
    """
    required = constant_array(REQUIRED_HEADERS.values(), "string")
    names = F.col("_names")
    duplicates = F.filter(
        required, lambda name: F.size(names) - F.size(F.array_remove(names, name)) > 1
    )
    status = (
        F.when(~is_export(F.col("object_key"), prefix), "ignored")
        .when(F.expr("absent_headers <> '' OR repeated_headers <> ''"), "refused")
        .otherwise("ok")
    )
    return (
        headers_df.withColumn(
            "_names",
            prevent_inlining(F.coalesce(parse_csv_line(F.col("header")), F.array())),
        )
        .withColumns(
            {
                "absent_headers": F.array_join(
                    F.sort_array(F.array_except(required, names)), ";"
                ),
                "repeated_headers": F.array_join(F.sort_array(duplicates), ";"),
                "other_headers": F.size(
                    F.filter(names, lambda name: ~F.array_contains(required, name))
                ).cast("long"),
                "width": F.size(names),
                "positions": F.transform(
                    required, lambda name: F.array_position(names, name).cast("int")
                ),
            }
        )
        .withColumn("status", status)
        .drop("header", "_names")
    )


def parse_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each row's ``line_text`` using the ``width`` and ``positions`` of its file.

    Returns ``passthrough_cols``, ``line_text``, ``reason``, ``response_id`` and the required answers as strings
    (null if empty). ``reason`` is null for valid records and holds the rejection reason otherwise.
    """

    def extract_required_cells(fields: Column) -> Column:
        cells = F.transform(
            "positions",
            lambda position: F.nullif(F.element_at(fields, position), F.lit("")),
        )
        return F.when(F.size(fields) == F.col("width"), cells)

    has_valid_id = r"get(_cells, 0) RLIKE r'\A\d{1,18}\z'"
    reason = f"""CASE WHEN line_text = '' THEN 'blank' WHEN _cells IS NULL THEN 'shape' WHEN {has_valid_id} THEN NULL
                      WHEN get(_cells, 0) = '{ID_HEADER}' THEN 'header' ELSE 'bad_id' END"""
    return lines_df.withColumn(
        "_cells",
        prevent_inlining(
            let(parse_csv_line(F.col("line_text")), extract_required_cells)
        ),
    ).selectExpr(
        *passthrough_cols,
        "line_text",
        f"{reason} AS reason",
        f"if({has_valid_id}, bigint(get(_cells, 0)), NULL) AS response_id",
        *(
            f"get(_cells, {index}) AS {name}"
            for index, name in enumerate(REQUIRED_ANSWERS, 1)
        ),
    )
