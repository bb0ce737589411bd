"""Text cleaning and content hashes.

These expressions are applied to dozens of columns at a time, so they are built as SQL strings to
send the whole projection to Spark in one call.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KEY_SEPARATOR = "||"


def clean_text_sql(text: str) -> str:
    """Return SQL that trims spaces (not other whitespace) and converts empty strings to null."""
    return f"nullif(trim({text}), '')"


def clean_text(df: DataFrame) -> DataFrame:
    """Trim spaces and convert empty strings to null in every string column of ``df``."""
    return df.selectExpr(
        *(
            (
                f"{clean_text_sql(f'`{field.name}`')} AS `{field.name}`"
                if isinstance(field.dataType, StringType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def key_text(exprs: Iterable[str]) -> Column:
    """Concatenate SQL string expressions with ``||``, treating nulls as empty. Never returns null.

    Values that contain the separator can collide: ``('a||b', 'c')`` and ``('a', 'b||c')``. The
    format is kept for compatibility with stored keys; ``quality.keys`` counts the collisions.
    """
    return F.expr(f"array_join(array({', '.join(exprs)}), '{KEY_SEPARATOR}', '')")


def content_key(text: Column) -> Column:
    """Return the SHA-256 hash of a ``key_text`` value as lowercase hex."""
    return F.sha2(text, 256)


def row_digest(col_names: Iterable[str]) -> Column:
    """Return a SHA-256 row hash to use in place of the full row in shuffles and state.

    Values are hashed as a JSON array, so unlike a content key the encoding is unambiguous and
    distinguishes null from an empty string.
    """
    cast_exprs = ", ".join(f"CAST(`{name}` AS STRING)" for name in col_names)
    return F.expr(f"unhex(sha2(to_json(array({cast_exprs})), 256))")


def full_name() -> Column:
    """Join ``first_name`` and ``last_name`` with a space, or return '' if both are null."""
    return F.concat_ws(" ", "first_name", "last_name")
