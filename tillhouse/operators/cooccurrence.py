"""Exact co-occurrence counts for item pairs in at least two baskets, for baskets of any size.

Small baskets produce a bounded number of pairs per line and are expanded directly. Large baskets
are first pruned by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item is removed from
the largest basket containing it. Of the baskets two items share, only the largest can lose either
item, so a pair sharing two or more is still found, and one lookup restores its exact count. A
wholesale order of the entire catalogue therefore generates no pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.ordered import row_number
from tillhouse.operators.sizes import choose_shuffle_partitions
from tillhouse.sources.scratch import release, stage, stage_with_count

SMALL_BASKET_LINES = 64
TILE_ITEMS = 128


class Cooccurrence(NamedTuple):
    """Basket counts, with items identified by integer ids assigned in name order.

    ``pairs`` holds ``item_a`` < ``item_b`` and their ``shared`` basket count. ``items`` holds each
    ``item`` with its ``name`` and ``baskets`` count. The ``baskets`` field is the overall total.
    """

    pairs: DataFrame
    items: DataFrame
    baskets: int


def count_cooccurrences(
    lines: DataFrame, basket: Sequence[str], item: str, line: str
) -> Cooccurrence:
    """Count baskets per item and per repeated pair, counting each item once per basket.

    ``basket``, ``item`` and ``line`` name the key columns, which must not contain nulls.
    """
    # Two hashes form a 128-bit key, making collisions negligible even for a trillion baskets.
    hashes = (F.xxhash64(F.lit(half), *basket).alias(half) for half in ("high", "low"))
    keyed = lines.select(F.struct(*hashes), item, line).toDF("basket", "name", "line")
    item_ids = stage(row_number(keyed.select("name").distinct(), "item", ["name"]))
    lines = stage(salted_join(keyed, item_ids, spread_by="line").drop("name"))

    large_baskets, num_large = stage_with_count(
        lines.groupBy("basket").count().filter(F.col("count") > SMALL_BASKET_LINES)
    )
    small_baskets, num_small = stage_with_count(
        salted_join(lines, large_baskets, spread_by="line", how="left_anti")
        .groupBy("basket.high", "basket.low")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items")
    )
    pairs = _generate_pairs(small_baskets)
    occurrences = small_baskets.select(F.explode("items").alias("item"))
    if num_large:
        basket_items = stage(
            salted_join(lines, large_baskets, spread_by="line", how="inner")
            .select(F.struct("count", "basket.*").alias("basket"), "item")
            .distinct()
        )
        occurrences = occurrences.union(basket_items.select("item"))
        pair_counts = _count_with_large_baskets(pairs, basket_items)
    else:
        pair_counts = _count_pairs(pairs)
    items = item_ids.join(
        occurrences.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")), "item"
    )
    repeated_pairs = stage(pair_counts.filter(F.col("shared") >= 2))
    items = stage(items)
    release(item_ids, lines, large_baskets, small_baskets)
    return Cooccurrence(repeated_pairs, items, num_small + num_large)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("shared"))


def _generate_pairs(sorted_items: DataFrame) -> DataFrame:
    following_items = F.slice("items", F.col("position") + 2, F.size("items"))
    exploded = sorted_items.select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    return exploded.select("item_a", F.explode(following_items).alias("item_b"))


def _count_with_large_baskets(
    small_pairs: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Count pairs across all baskets, applying prefix filtering to the large ones.

    ``basket_items`` holds the items of the large baskets, whose ids sort by basket size.
    """
    pruned = stage(basket_items.groupBy("item").agg(F.max("basket").alias("basket")))
    remaining = stage(basket_items.join(pruned, ["item", "basket"], "left_anti"))
    pair_counts = stage(
        _count_pairs(small_pairs.union(_generate_tiled_pairs(remaining)))
    )
    candidates = salted_join(
        pair_counts.withColumn("pair", F.hash("item_a", "item_b")),
        pruned.toDF("item_a", "left_by_a"),
        pruned.toDF("item_b", "left_by_b"),
        spread_by="pair",
    )
    # Of the two baskets the items were pruned from, only the smaller can hold an uncounted pair.
    basket_a = F.col("left_by_a")
    basket_b = F.col("left_by_b")
    basket = F.when(basket_a <= basket_b, basket_a).when(basket_b < basket_a, basket_b)
    item = F.when(basket_a <= basket_b, F.col("item_b")).otherwise(F.col("item_a"))
    join_key = F.struct(basket.alias("basket"), item.alias("item")).alias("content")
    keyed_pairs = stage(
        candidates.select("item_a", "item_b", "pair", "shared", join_key)
    )
    release(pair_counts, remaining, pruned)
    lookup = basket_items.select(
        F.struct("basket", "item").alias("content"), F.lit(1).alias("missed")
    )
    exact_count = (F.col("shared") + F.zeroifnull("missed")).alias("shared")
    return salted_join(keyed_pairs, lookup, spread_by="pair").select(
        "item_a", "item_b", exact_count
    )


def _generate_tiled_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate each basket's item pairs in tiles, distributing large baskets across tasks."""
    with_size = with_group_aggregates(
        basket_items, ["basket"], "item", size=(F.sum, F.lit(1))
    )
    blocks = (
        with_size.withColumn("blocks", F.ceil(F.col("size") / TILE_ITEMS))
        .groupBy(
            "basket",
            "blocks",
            F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block"),
        )
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    # Tiles grow when exploded, so their shuffle size must not determine the partition count.
    tile_key = ["basket", F.least("block", "other"), F.greatest("block", "other")]
    tiles = (
        blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.struct(*tile_key).alias("tile"), "items")
        .repartition(choose_shuffle_partitions(basket_items), "tile")
        .groupBy("tile")
        .agg(F.collect_list("items").alias("sides"))
    )
    return (
        tiles.select(F.explode(F.col("sides")[0]).alias("x"), "sides")
        .withColumn("y", F.explode(F.element_at("sides", -1)))
        .filter((F.size("sides") == 2) | (F.col("x") < F.col("y")))
        .select(F.least("x", "y"), F.greatest("x", "y"))
    )
