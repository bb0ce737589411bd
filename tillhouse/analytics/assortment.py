"""Product performance and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    to_report_amount,
    coalesce_zero,
    ratio,
    aggregate_sales,
)
from tillhouse.operators.communities import detect_communities
from tillhouse.operators.cooccurrence import Cooccurrence, count_cooccurrences
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.pagerank import bipartite_pagerank
from tillhouse.reports.products import SALES_RANK_COLUMNS, product_totals
from tillhouse.sources.scratch import stage
from tillhouse.star.lines import join_date_dimension


def rank_category_leaders(
    fact_sales: DataFrame,
    dim_dates: DataFrame,
    dim_products: DataFrame,
    max_rank: int = 3,
) -> DataFrame:
    """Return the top-selling products per category and month, including ties.

    Spark also applies the rank limit before the window shuffle, so each task shuffles only its
    local top-ranked rows, regardless of category size.
    """
    totals_df = aggregate_sales(
        join_date_dimension(fact_sales, dim_dates),
        month_start("date").alias("period_start"),
        "product_key",
    )
    rank_window = Window.partitionBy("period_start", "product_category").orderBy(
        *(F.desc_nulls_last(name) for name in SALES_RANK_COLUMNS)
    )
    return (
        join_dimension(totals_df, dim_products, product_category="category")
        .withColumn("category_rank", F.dense_rank().over(rank_window))
        .filter(F.col("category_rank") <= max_rank)
        .select(
            "period_start",
            "product_category",
            "product_key",
            coalesce_zero("quantity").alias("quantity"),
            to_report_amount("revenue").alias("revenue"),
            "category_rank",
        )
    )


def assign_abc_classes(
    fact_sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify positive-revenue products by the cumulative revenue share of those ranked above."""
    positive_revenue_df = (
        product_totals(fact_sales).drop("quantity").filter(F.col("revenue") > 0)
    )
    cumulative_df = with_running_totals(
        positive_revenue_df,
        [F.desc("revenue"), "product_key"],
        position=F.lit(1),
        so_far=F.col("revenue"),
    )
    preceding_revenue = F.col("so_far") - F.col("revenue")
    total_revenue = F.col("so_far_overall")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return cumulative_df.select(
        "product_key",
        to_report_amount("revenue").alias("revenue"),
        "position",
        ratio("so_far", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_co_purchased_pairs(fact_sales: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    pairs_df, products_df, basket_count = _build_basket_cooccurrence(fact_sales)
    pair_counts_df = salted_join(
        pairs_df.withColumn("pair", F.xxhash64("item_a", "item_b")),
        products_df.toDF("item_a", "product_a", "baskets_a"),
        products_df.toDF("item_b", "product_b", "baskets_b"),
        spread_by="pair",
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pair_counts_df.select(
        "product_a",
        "product_b",
        F.col("shared").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        (F.col("shared") * float(basket_count) / lift_denominator).alias("lift"),
    )


def detect_product_communities(
    fact_sales: DataFrame, dim_products: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign every product sold to a community in the co-purchase graph.

    Edges are weighted by the number of shared baskets and require at least two, since a single
    co-occurrence is not evidence of association. Isolated products form singleton communities.
    Each community is identified by its minimum product key and reported with its size and revenue.
    """
    pairs_df, products_df, _ = _build_basket_cooccurrence(fact_sales)
    detected_df = products_df.join(
        detect_communities(pairs_df, resolution).toDF("item", "found"), "item"
    )
    assignments_df = detected_df.select(F.col("name").alias("product_key"), "found")
    community = F.struct("found", F.when(F.col("found").isNull(), F.col("product_key")))
    members_df = stage(
        join_dimension(product_totals(fact_sales), assignments_df, "found").select(
            "product_key", "revenue", community.alias("community")
        )
    )
    community_stats_df = with_group_aggregates(
        members_df,
        ["community"],
        "product_key",
        community_key=(F.min, "product_key"),
        community_size=(F.sum, F.lit(1)),
        community_revenue=(F.sum, "revenue"),
    )
    return join_dimension(
        community_stats_df,
        dim_products,
        "pet_category",
        product_name="name",
        product_category="category",
    ).select(
        "product_key",
        "community_key",
        "community_size",
        to_report_amount("community_revenue").alias("community_revenue"),
        "product_name",
        "product_category",
        "pet_category",
        to_report_amount("revenue").alias("revenue"),
    )


def compute_product_pagerank(
    fact_sales: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank on the customer-product graph, ignoring repeat purchases."""
    scores_df = bipartite_pagerank(
        fact_sales, "product_key", "customer_key", iterations, damping
    )
    return scores_df.toDF("product_key", "buyer_count", "importance")


def _build_basket_cooccurrence(fact_sales: DataFrame) -> Cooccurrence:
    """Count product co-occurrences in baskets keyed by customer, store and date."""
    dated_sales_df = fact_sales.filter(F.col("date_key").isNotNull())
    basket_keys = ["customer_key", "store_key", "date_key"]
    return count_cooccurrences(
        dated_sales_df, basket_keys, item="product_key", line="sale_key"
    )
