"""Content fingerprints that identify extracts with no explicit batch ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import row_digest


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a content fingerprint that is independent of row order and storage location.

    It combines the row count with two sums of row hashes, so duplicate rows affect the result.
    """
    digests = df.select(row_digest(df.columns).alias("digest"))
    salted_hashes = (
        F.xxhash64(F.lit(salt), "digest").cast("decimal(28)") for salt in range(2)
    )
    row_count, *checksums = digests.agg(
        F.count(F.lit(1)), *map(F.sum, salted_hashes)
    ).first()
    return f"{row_count} rows " + "".join(
        f"{int(checksum or 0) % 2**64:016x}" for checksum in checksums
    )


def get_fingerprint_row_count(fingerprint: str) -> int:
    """Extract the row count from a ``compute_fingerprint`` result."""
    return int(fingerprint.partition(" rows ")[0])
