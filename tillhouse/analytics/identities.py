"""Identity resolution for customers split across content keys by pet category or changed details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import clean_text_sql
from tillhouse.operators.components import connected_components
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import stage


def resolve_identities(dim_customers: DataFrame) -> DataFrame:
    """Map each row to a person, identified by their minimum customer key, with their row count.

    Rows match on email, or on source id and last name, and matches are transitive. These
    identifiers are the graph's nodes and each row is an edge between its two identifiers, so an
    email shared by millions of rows does not cause a pairwise explosion.
    """
    source_id = F.col("source_customer_id").cast("string")
    match_keys = dim_customers.select(
        "customer_key",
        F.concat(F.lit("email:"), _normalize_text("email")).alias("email"),
        F.concat(
            F.lit("name:"), source_id, F.lit(":"), _normalize_text("last_name")
        ).alias("name"),
    )
    components = connected_components(
        stage(match_keys.select("email", "name").dropna().distinct())
    )
    fallback_node = F.concat(F.lit("row:"), "customer_key")
    nodes = match_keys.select(
        "customer_key", F.coalesce("email", "name", fallback_node).alias("node")
    )
    identities = stage(
        salted_join(nodes, components, spread_by="customer_key").select(
            "customer_key", F.coalesce("component", "node").alias("person")
        )
    )
    return with_group_aggregates(
        identities,
        ["person"],
        "customer_key",
        person_key=(F.min, "customer_key"),
        person_rows=(F.sum, F.lit(1)),
    ).drop("person")


def _normalize_text(col_name: str) -> Column:
    """Clean a string column and lowercase ASCII letters only."""
    return F.translate(
        F.expr(clean_text_sql(col_name)), ascii_uppercase, ascii_lowercase
    )
