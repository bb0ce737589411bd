"""Explicit schemas for the wide table, the star schema and the reports. Nothing is inferred."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
RATING = DecimalType(3, 2)
RAW_AMOUNT = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
AMOUNT_SUM = DecimalType(28, 2)


@dataclass(frozen=True)
class Required:
    """Marks a column as non-nullable."""

    data_type: DataType


def columns(**column_specs: DataType | Required) -> StructType:
    """Build a schema from ``name=type`` pairs, in the order given."""
    schema = StructType()
    for name, spec in column_specs.items():
        required = isinstance(spec, Required)
        data_type = spec.data_type if required else spec
        schema.add(
            name,
            TEXT if isinstance(data_type, VarcharType) else data_type,
            not required,
        )
    return schema


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, sort order and file format."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    order: tuple[str, ...] = field(default=(), compare=False)
    file_format: str = field(default="parquet", compare=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The first column, which is the primary key of star schema and report tables."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        """The column definitions for a ``CREATE TABLE`` statement."""
        return ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            + ("" if column.nullable else " NOT NULL")
            for column in self.schema
        )

    def shape(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the schema's order and types."""
        return df.selectExpr(
            *(f"{_cast_sql(column)} AS `{column.name}`" for column in self.schema)
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Like ``shape``, but make required columns non-nullable; a null in one fails the job."""
        return df.selectExpr(
            *(
                f"{_cast_sql(column) if column.nullable else _not_null_sql(column)} AS `{column.name}`"
                for column in self.schema
            )
        )


def _cast_sql(column: StructField) -> str:
    return f"CAST(`{column.name}` AS {column.dataType.simpleString()})"


def _not_null_sql(column: StructField) -> str:
    # The fallback literal is unreachable, but it makes Spark infer the column as non-nullable.
    fallbacks = {TEXT: "''", DATE: "DATE'1970-01-01'", BOOLEAN: "false"}
    error_sql = f"raise_error('{column.name} must not be null')"
    return f"coalesce({_cast_sql(column)}, {error_sql}, {fallbacks.get(column.dataType, '0')})"


def joined(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([column for schema in schemas for column in schema])


# Sale line columns in CSV file order, with the length limits enforced by the loader.
_WIDE_COLUMNS = {
    "id": BIGINT,
    "customer_first_name": VarcharType(100),
    "customer_last_name": VarcharType(100),
    "customer_age": INT,
    "customer_email": VarcharType(255),
    "customer_country": VarcharType(100),
    "customer_postal_code": VarcharType(50),
    "customer_pet_type": VarcharType(100),
    "customer_pet_name": VarcharType(100),
    "customer_pet_breed": VarcharType(100),
    "seller_first_name": VarcharType(100),
    "seller_last_name": VarcharType(100),
    "seller_email": VarcharType(255),
    "seller_country": VarcharType(100),
    "seller_postal_code": VarcharType(50),
    "product_name": VarcharType(255),
    "product_category": VarcharType(100),
    "product_price": RAW_AMOUNT,
    "product_quantity": INT,
    "sale_date": DATE,
    "sale_customer_id": BIGINT,
    "sale_seller_id": BIGINT,
    "sale_product_id": BIGINT,
    "sale_quantity": INT,
    "sale_total_price": RAW_AMOUNT,
    "store_name": VarcharType(255),
    "store_location": VarcharType(255),
    "store_city": VarcharType(100),
    "store_state": VarcharType(100),
    "store_country": VarcharType(100),
    "store_phone": VarcharType(50),
    "store_email": VarcharType(255),
    "pet_category": VarcharType(100),
    "product_weight": RAW_AMOUNT,
    "product_color": VarcharType(100),
    "product_size": VarcharType(100),
    "product_brand": VarcharType(100),
    "product_material": VarcharType(100),
    "product_description": TEXT,
    "product_rating": RATING,
    "product_reviews": INT,
    "product_release_date": DATE,
    "product_expiry_date": DATE,
    "supplier_name": VarcharType(255),
    "supplier_contact": VarcharType(255),
    "supplier_email": VarcharType(255),
    "supplier_phone": VarcharType(50),
    "supplier_address": VarcharType(255),
    "supplier_city": VarcharType(100),
    "supplier_country": VarcharType(100),
}

TEXT_LIMITS = {
    name: dtype.length
    for name, dtype in _WIDE_COLUMNS.items()
    if isinstance(dtype, VarcharType)
}

RAW_SALES = Table("raw_sales", columns(**_WIDE_COLUMNS))

# The wide table schema with prices, total and weight widened to the star schema's precision.
WIDENED_SALES = columns(
    **{
        name: AMOUNT if dtype == RAW_AMOUNT else dtype
        for name, dtype in _WIDE_COLUMNS.items()
    }
)

CSV_RECORDS = Table(
    "csv_records",
    columns(
        folder=TEXT,
        file_name=TEXT,
        record_no=BIGINT,
        record_text=TEXT,
        arrived_at=TIMESTAMP,
    ),
)

DIM_CUSTOMERS = Table(
    "dim_customers",
    columns(
        customer_key=Required(TEXT),
        source_customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        age=INT,
        email=TEXT,
        country=TEXT,
        postal_code=TEXT,
        pet_type=TEXT,
        pet_name=TEXT,
        pet_breed=TEXT,
        pet_category=TEXT,
    ),
)

DIM_SELLERS = Table(
    "dim_sellers",
    columns(
        seller_key=Required(TEXT),
        source_seller_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        country=TEXT,
        postal_code=TEXT,
    ),
)

DIM_PRODUCTS = Table(
    "dim_products",
    columns(
        product_key=Required(TEXT),
        source_product_id=BIGINT,
        name=TEXT,
        category=TEXT,
        pet_category=TEXT,
        price=AMOUNT,
        stock_quantity=INT,
        weight=AMOUNT,
        color=TEXT,
        size=TEXT,
        brand=TEXT,
        material=TEXT,
        description=TEXT,
        rating=RATING,
        reviews=INT,
        release_date=DATE,
        expiry_date=DATE,
    ),
)

DIM_STORES = Table(
    "dim_stores",
    columns(
        store_key=Required(TEXT),
        name=TEXT,
        location=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        phone=TEXT,
        email=TEXT,
    ),
)

DIM_SUPPLIERS = Table(
    "dim_suppliers",
    columns(
        supplier_key=Required(TEXT),
        name=TEXT,
        contact=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        country=TEXT,
    ),
)

DIM_DATES = Table(
    "dim_dates",
    columns(
        date_key=Required(BIGINT),
        date=Required(DATE),
        year=Required(INT),
        quarter=Required(INT),
        month=Required(INT),
        day=Required(INT),
        weekday=Required(TEXT),
    ),
)

FACT_SALES = Table(
    "fact_sales",
    columns(
        sale_key=Required(BIGINT),
        source_row_id=BIGINT,
        date_key=BIGINT,
        customer_key=Required(TEXT),
        seller_key=Required(TEXT),
        product_key=Required(TEXT),
        store_key=Required(TEXT),
        supplier_key=Required(TEXT),
        sale_customer_id=BIGINT,
        sale_seller_id=BIGINT,
        sale_product_id=BIGINT,
        sale_quantity=INT,
        sale_total_price=AMOUNT,
        product_price=AMOUNT,
    ),
)

DIMENSION_TABLES = (
    DIM_CUSTOMERS,
    DIM_SELLERS,
    DIM_PRODUCTS,
    DIM_STORES,
    DIM_SUPPLIERS,
    DIM_DATES,
)
STAR_TABLES = (*DIMENSION_TABLES, FACT_SALES)

REPORT_PRODUCT_SALES = Table(
    "report_product_sales",
    columns(
        product_key=Required(TEXT),
        source_product_id=BIGINT,
        product_name=TEXT,
        product_category=TEXT,
        pet_category=TEXT,
        product_brand=TEXT,
        total_quantity_sold=Required(BIGINT),
        total_revenue=Required(DOUBLE),
        avg_rating=DOUBLE,
        reviews_count=BIGINT,
        product_sales_rank=Required(INT),
        category_total_revenue=Required(DOUBLE),
    ),
    order=("product_sales_rank", "product_key"),
)

REPORT_CUSTOMER_SALES = Table(
    "report_customer_sales",
    columns(
        customer_key=Required(TEXT),
        source_customer_id=BIGINT,
        customer_full_name=Required(TEXT),
        customer_country=TEXT,
        total_purchase_amount=Required(DOUBLE),
        orders_count=Required(BIGINT),
        average_order_value=Required(DOUBLE),
        customer_sales_rank=Required(INT),
        country_customer_count=Required(BIGINT),
    ),
    order=("customer_sales_rank", "customer_key"),
)

REPORT_TIME_SALES = Table(
    "report_time_sales",
    columns(
        period_start=Required(DATE),
        year=Required(INT),
        month=Required(INT),
        total_revenue=Required(DOUBLE),
        total_quantity_sold=Required(BIGINT),
        orders_count=Required(BIGINT),
        average_order_value=Required(DOUBLE),
        previous_month_revenue=DOUBLE,
        revenue_delta=DOUBLE,
        yearly_total_revenue=Required(DOUBLE),
    ),
    order=("year", "month"),
)

REPORT_STORE_SALES = Table(
    "report_store_sales",
    columns(
        store_key=Required(TEXT),
        store_name=TEXT,
        store_city=TEXT,
        store_state=TEXT,
        store_country=TEXT,
        total_revenue=Required(DOUBLE),
        orders_count=Required(BIGINT),
        average_order_value=Required(DOUBLE),
        store_sales_rank=Required(INT),
        city_revenue=Required(DOUBLE),
        country_revenue=Required(DOUBLE),
    ),
    order=("store_sales_rank", "store_key"),
)

REPORT_SUPPLIER_SALES = Table(
    "report_supplier_sales",
    columns(
        supplier_key=Required(TEXT),
        supplier_name=TEXT,
        supplier_city=TEXT,
        supplier_country=TEXT,
        total_revenue=Required(DOUBLE),
        total_quantity_sold=Required(BIGINT),
        average_product_price=DOUBLE,
        supplier_sales_rank=Required(INT),
        country_revenue=Required(DOUBLE),
    ),
    order=("supplier_sales_rank", "supplier_key"),
)

REPORT_PRODUCT_QUALITY = Table(
    "report_product_quality",
    columns(
        product_key=Required(TEXT),
        source_product_id=BIGINT,
        product_name=TEXT,
        product_category=TEXT,
        rating=DOUBLE,
        reviews_count=BIGINT,
        total_quantity_sold=Required(BIGINT),
        total_revenue=Required(DOUBLE),
        highest_rating_rank=Required(INT),
        lowest_rating_rank=Required(INT),
        reviews_rank=Required(INT),
        rating_sales_correlation=DOUBLE,
    ),
    order=("highest_rating_rank", "product_key"),
)
