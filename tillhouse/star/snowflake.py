"""The snowflake schema: stores and suppliers reference shared city and country tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.text import content_key, key_text
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.joins import union_all
from tillhouse.schemas import TEXT, Required, Table, columns, joined
from tillhouse.sources.store import Source, Tables
from tillhouse.star.entities import STORE, SUPPLIER, Entity


def _define_dimension_table(entity: Entity) -> Table:
    retained_fields = [
        field for field in entity.table.schema if field.name not in ("city", "country")
    ]
    schema = joined(StructType(retained_fields), columns(city_key=Required(TEXT)))
    return Table(f"snowflake_{entity.name}s", schema)


COUNTRIES = Table(
    "snowflake_countries", columns(country_key=Required(TEXT), country=TEXT)
)
CITIES = Table(
    "snowflake_cities",
    columns(city_key=Required(TEXT), city=TEXT, country_key=Required(TEXT)),
)
DIMENSION_TABLES = {
    entity: _define_dimension_table(entity) for entity in (STORE, SUPPLIER)
}


def build_snowflake_tables(star_source: Source) -> Tables:
    """Build the country and city tables, and store and supplier dimensions that reference a city.

    The city key includes the country, since the same city name can occur in several countries.
    """
    dimensions = {
        table: _with_location_keys(star_source.read(entity.table))
        for entity, table in DIMENSION_TABLES.items()
    }
    locations_df = union_all(dimensions.values())
    location_tables = {
        table: locations_df.select(*table.columns).distinct()
        for table in (COUNTRIES, CITIES)
    }
    return {**location_tables, **dimensions}


def resolve_member_locations(snowflake_source: Source) -> DataFrame:
    """Join every store and supplier to its city and country."""
    members_df = union_all(
        snowflake_source.read(table).select(
            F.lit(entity.name).alias("member_type"),
            F.col(entity.key).alias("member_key"),
            "city_key",
        )
        for entity, table in DIMENSION_TABLES.items()
    )
    for location_table in (CITIES, COUNTRIES):
        members_df = salted_join(
            members_df, snowflake_source.read(location_table), spread_by="member_key"
        )
    return members_df.select(
        "member_type", "member_key", "city_key", "country_key", "city", "country"
    )


def _with_location_keys(dimension_df: DataFrame) -> DataFrame:
    return (
        dimension_df.withColumns(
            {name: F.nullif(name, F.lit("")) for name in ("city", "country")}
        )
        .withColumn("country_key", content_key(key_text(["country"])))
        .withColumn("city_key", content_key(key_text(["country_key", "city"])))
    )
