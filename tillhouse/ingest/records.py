"""Strict and lenient parsing of CSV records into sale lines. Records are validated independently.

Logic shared by all 50 fields is applied to an array. Per-field expressions would generate a
method too large for the JVM to compile, which more than doubles the runtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.csv_fields import (
    split_sql,
    try_cast_sql,
    unquote_sql,
    well_formed_sql,
)
from tillhouse.functions.text import clean_text_sql
from tillhouse.schemas import RAW_SALES, TEXT, TEXT_LIMITS, WIDENED_SALES

FIELD_COUNT = len(RAW_SALES.columns)
RECORD_KEY_COLUMNS = ("folder", "file_name", "record_no")

_FIELD_TEXT_SQL = {
    name: f"get(_texts, {index})" for index, name in enumerate(RAW_SALES.columns)
}
_NUMERIC_AND_DATE_COLUMNS = [
    column.name for column in RAW_SALES.schema if column.dataType != TEXT
]
_PARSE_FAILED_SQL = {
    name: f"{name} IS NULL AND {_FIELD_TEXT_SQL[name]} IS NOT NULL"
    for name in _NUMERIC_AND_DATE_COLUMNS
}
_SALE_COLUMNS = [
    name if name in _NUMERIC_AND_DATE_COLUMNS else f"{expr} AS {name}"
    for name, expr in _FIELD_TEXT_SQL.items()
]


def in_csv_file() -> Column:
    return F.col("file_name").endswith(".csv")


def is_data_record() -> Column:
    """Match data records in ``*.csv`` files. Record 0 is always treated as the header."""
    return in_csv_file() & (F.col("record_no") != 0)


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each record, adding ``reason``, ``column_name`` and the 50 typed columns.

    ``reason`` is null for a valid record. Otherwise it names the first failed check: ``encoding``
    (not UTF-8), ``quoting``, ``field_count`` or ``value``. For ``value`` errors, ``column_name``
    is the leftmost invalid column.
    """
    max_lengths_sql = ", ".join(
        str(TEXT_LIMITS.get(name, "NULL")) for name in RAW_SALES.columns
    )
    too_long_sql = "(text, most) -> octet_length(text) > most AND length(text) > most"
    first_too_long_sql = f"array_position(zip_with(_texts, array({max_lengths_sql}), {too_long_sql}), true)"
    parse_failure_cases = " ".join(
        f"WHEN {condition} THEN {RAW_SALES.columns.index(name) + 1}"
        for name, condition in _PARSE_FAILED_SQL.items()
    )
    first_invalid_position = F.expr(
        f"int(least(nullif(_too_long, 0), CASE {parse_failure_cases} END))"
    )
    format_error = (
        F.when(~F.is_valid_utf8("record_text"), "encoding")
        .when(~F.col("_well_formed"), "quoting")
        .when(F.size("_texts") != FIELD_COUNT, "field_count")
    )
    column_names = F.split(F.lit(",".join(RAW_SALES.columns)), ",")
    validation_columns = {
        "reason": format_error.when(F.col("_misfit").isNotNull(), "value"),
        "column_name": F.when(
            format_error.isNull(), F.element_at(column_names, F.col("_misfit"))
        ),
    }
    return (
        _with_text_fields(records, unquote_sql("field"))
        .selectExpr(
            "*",
            f"{first_too_long_sql} AS _too_long",
            *_build_cast_exprs(RAW_SALES.schema),
        )
        .withColumn("_misfit", first_invalid_position)
        .withColumns(validation_columns)
        .selectExpr(*records.columns, *validation_columns, *_SALE_COLUMNS)
    )


def validate_data_records(records: DataFrame) -> DataFrame:
    """Run ``validate_records`` on data records, keeping ``record_text`` only for invalid ones."""
    invalid_text = F.when(F.col("reason").isNotNull(), F.make_valid_utf8("record_text"))
    return validate_records(records.filter(is_data_record())).withColumn(
        "record_text", invalid_text
    )


def parse_records_lenient(records: DataFrame) -> DataFrame:
    """Clean and cast well-formed UTF-8 data records with 50 fields, tolerating invalid values.

    Text length limits are not enforced. Unparseable numbers and dates become null and are counted
    per record in ``nulled_fields``.
    """
    nulled_count_sql = f"size(filter(array({', '.join(_PARSE_FAILED_SQL.values())}), unreadable -> unreadable))"
    return (
        _with_text_fields(
            records.filter(is_data_record()), clean_text_sql(unquote_sql("field"))
        )
        .filter(
            f"is_valid_utf8(record_text) AND _well_formed AND size(_texts) = {FIELD_COUNT}"
        )
        .selectExpr("*", *_build_cast_exprs(WIDENED_SALES))
        .selectExpr(
            *RECORD_KEY_COLUMNS, *_SALE_COLUMNS, f"{nulled_count_sql} AS nulled_fields"
        )
    )


def _with_text_fields(records: DataFrame, field_sql: str) -> DataFrame:
    """Add ``_well_formed`` and the ``_texts`` array, applying ``field_sql`` to each ``field``."""
    struct_sql = (
        f"struct({well_formed_sql('record_text', 'fields')} AS _well_formed, "
        f"transform(fields, field -> {field_sql}) AS _texts)"
    )
    # A single-row generator stops downstream filters from re-evaluating the split for each field.
    parsed_sql = f"transform(array({split_sql('record_text')}), fields -> {struct_sql})"
    return records.selectExpr("*", f"inline({parsed_sql})")


def _build_cast_exprs(schema: StructType) -> list[str]:
    return [
        f"{try_cast_sql(_FIELD_TEXT_SQL[name], schema[name].dataType)} AS {name}"
        for name in _NUMERIC_AND_DATE_COLUMNS
    ]
