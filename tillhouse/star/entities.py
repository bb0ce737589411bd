"""The five dimension entities in a sale line, and their natural keys.

Source IDs restart in every file, so dimension members are identified by a content hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.dates import date_key
from tillhouse.functions.text import clean_text, content_key, key_text


@dataclass(frozen=True)
class Entity:
    """A dimension and the source columns of its natural key, in the order they are hashed."""

    name: str
    table: schemas.Table
    identity: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def source_id(self) -> str:
        return f"sale_{self.name}_id"

    @property
    def wide_columns(self) -> dict[str, str]:
        """A mapping of dimension columns to source columns, in dimension schema order."""
        overrides = {
            f"source_{self.name}_id": self.source_id,
            "stock_quantity": "product_quantity",
            "pet_category": "pet_category",
        }
        return {
            column: overrides.get(column, f"{self.name}_{column}")
            for column in self.table.columns[1:]
        }

    @property
    def attributes(self) -> list[str]:
        """The non-key source columns, which can vary across a member's sale lines."""
        return [
            column
            for column in self.wide_columns.values()
            if column not in self.identity
        ]

    def key_text(self) -> Column:
        return key_text(f"trim(CAST({name} AS STRING))" for name in self.identity)

    def key_column(self) -> Column:
        """Return the hash key expression, which gives the same key for raw and cleaned rows."""
        return content_key(self.key_text()).alias(self.key)

    def lookup(self, dimension_df: DataFrame, *columns: str) -> DataFrame:
        """Select the dimension key and the given columns, aliased to their source names."""
        alias_exprs = (f"{column} AS {self.wide_columns[column]}" for column in columns)
        return dimension_df.selectExpr(self.key, *alias_exprs)


CUSTOMER = Entity(
    "customer",
    schemas.DIM_CUSTOMERS,
    (
        "sale_customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_country",
        "customer_postal_code",
        "customer_pet_type",
        "customer_pet_name",
        "customer_pet_breed",
        "pet_category",
    ),
)
SELLER = Entity(
    "seller",
    schemas.DIM_SELLERS,
    (
        "sale_seller_id",
        "seller_first_name",
        "seller_last_name",
        "seller_email",
        "seller_country",
        "seller_postal_code",
    ),
)
PRODUCT = Entity(
    "product",
    schemas.DIM_PRODUCTS,
    (
        "sale_product_id",
        "product_name",
        "product_category",
        "product_brand",
        "product_material",
        "product_color",
        "product_size",
        "pet_category",
    ),
)
STORE = Entity(
    "store",
    schemas.DIM_STORES,
    (
        "store_name",
        "store_location",
        "store_city",
        "store_state",
        "store_country",
        "store_phone",
        "store_email",
    ),
)
SUPPLIER = Entity(
    "supplier",
    schemas.DIM_SUPPLIERS,
    (
        "supplier_name",
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    ),
)
ENTITIES = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Clean text columns and cast monetary columns to the star schema's types."""
    return clean_text(raw_sales.to(schemas.WIDENED_SALES))


def add_dimension_keys(raw_sales: DataFrame) -> DataFrame:
    """Clean raw sales and add the five hash keys and the date key."""
    # As separate expressions alongside 50 columns, the hashes would generate a method too large
    # for the JVM to compile. Hashing over an array lets Spark's codegen split that method.
    hashes = F.transform(
        F.array(*(entity.key_text() for entity in ENTITIES)), content_key
    )
    key_cols = {
        entity.key: F.col("_keys")[index] for index, entity in enumerate(ENTITIES)
    }
    return (
        clean_sales(raw_sales)
        .withColumn("_keys", hashes)
        .withColumns({**key_cols, "date_key": date_key("sale_date")})
        .drop("_keys")
    )
