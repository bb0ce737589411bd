"""Per-category least squares regression of sales volume on rating and price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import has_multiple_values
from tillhouse.reports.products import product_totals

MIN_PRODUCTS = 10
MAX_SQUARED_CORRELATION = 0.9999


def fit_demand_models(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fit ``ln(volume) = intercept + rating_effect * rating + price_elasticity * ln(price)``.

    With two predictors, the closed-form solution needs only means and covariances, so one
    aggregation fits all categories. Results are null for categories with too few products or with
    constant or collinear values.
    """
    products = (
        product_totals(fact_sales)
        .join(dim_products, "product_key")
        .filter("rating IS NOT NULL AND price > 0 AND quantity > 0")
        .withColumns(
            {
                "r": F.col("rating").cast("double"),
                "p": F.ln("price"),
                "v": F.ln("quantity"),
            }
        )
    )
    covariance_pairs = ("rr", "rp", "pp", "rv", "pv", "vv")
    moments = products.groupBy(F.col("category").alias("product_category")).agg(
        F.count(F.lit(1)).alias("product_count"),
        (
            has_multiple_values("rating")
            & has_multiple_values("price")
            & has_multiple_values("quantity")
        ).alias("all_vary"),
        *(F.avg(name).alias(f"mean_{name}") for name in "rpv"),
        *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )

    rr, rp, pp, rv, pv, vv = (F.col(pair) for pair in covariance_pairs)
    determinant = rr * pp - rp * rp
    rating_coef = F.try_divide(pp * rv - rp * pv, determinant)
    price_coef = F.try_divide(rr * pv - rp * rv, determinant)
    estimates = {
        "intercept": F.col("mean_v")
        - rating_coef * F.col("mean_r")
        - price_coef * F.col("mean_p"),
        "rating_effect": rating_coef,
        "price_elasticity": price_coef,
        "r_squared": F.try_divide(rating_coef * rv + price_coef * pv, vv),
    }
    is_valid_fit = (
        (F.col("product_count") >= MIN_PRODUCTS)
        & F.col("all_vary")
        & (rp * rp <= MAX_SQUARED_CORRELATION * rr * pp)
    )
    return moments.select(
        "product_category",
        "product_count",
        *(F.when(is_valid_fit, value).alias(name) for name, value in estimates.items()),
    )
