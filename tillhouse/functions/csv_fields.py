"""SQL expressions for strict parsing of CSV input.

A field is either unquoted (no comma, quote or line break) or fully quoted with inner quotes doubled.
An unquoted empty field is null and ``""`` is an empty string. Spark's CSV reader can't validate
records because it repairs bad quoting, conflates those two cases and accepts numbers like ``1e3``.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DecimalType, StringType

# Match one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent backtracking, giving linear time and constant stack depth for any field length.
FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+),'

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
US_DATE_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *\z"


def split_sql(record: str) -> str:
    """Return SQL that splits a record into raw fields, stopping at the first malformed one."""
    return f"regexp_extract_all(concat({record}, ','), r'{FIELD_PATTERN}', 1)"


def well_formed_sql(record: str, fields: str) -> str:
    """Return SQL that checks whether the fields from ``split_sql`` cover the entire record."""
    return f"octet_length(array_join({fields}, ',')) = octet_length({record})"


def unquote_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a well-formed field."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    is_quoted = f"""startswith({field}, '"')"""
    return f"CASE WHEN {is_quoted} THEN {unescaped} WHEN {field} != '' THEN {field} END"


def try_cast_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that casts a string to ``data_type``, yielding null if invalid or out of range.

    Spaces around numbers and dates are ignored, and decimals are rounded half away from zero.
    """
    if isinstance(data_type, StringType):
        return expr
    if isinstance(data_type, DateType):
        ymd_expr = f"regexp_replace({expr}, r'{US_DATE_PATTERN}', '$3-$1-$2')"
        validated_expr = (
            f"CASE WHEN {expr} RLIKE r'{ISO_DATE_PATTERN}' THEN {expr} "
            f"WHEN {expr} RLIKE r'{US_DATE_PATTERN}' THEN {ymd_expr} END"
        )
    else:
        pattern = (
            DECIMAL_PATTERN if isinstance(data_type, DecimalType) else INTEGER_PATTERN
        )
        validated_expr = f"CASE WHEN {expr} RLIKE r'{pattern}' THEN {expr} END"
    return f"try_cast({validated_expr} AS {data_type.simpleString()})"
