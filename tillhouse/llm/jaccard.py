"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. ``prefix_groups`` groups the sets and
generates candidate bundle pairs; ``tiles`` expands those pairs and verifies their member sets.

Connected components don't need edges between sets already known to be connected. Each large cluster
of near-duplicates therefore gets a linear-time pre-pass (``scouting``) to find a connected core.
Only the sets outside that core then need to be compared with everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import tiles
from tillhouse.llm.components import connected_components
from tillhouse.llm.prefix_groups import find_candidate_bundles, compute_signatures
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.tasks import sanitize_text
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import stage, stage_with_count, stage_with_metric


class JaccardJoin:
    """Similarity join of ``(doc_id, text)`` rows. The constructor finds candidates; methods verify.

    Words are split on ASCII whitespace. Text shorter than the shingle width forms a single shingle.
    Null or blank text matches nothing, not even its duplicates. Every row counts as a document,
    including duplicate rows and rows with null or non-unique ids; null ids sort
    last. Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self, documents: DataFrame, similarity: Similarity = Similarity()
    ) -> None:
        self._documents = documents
        self._similarity = similarity
        self._texts = texts_df = documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("text_hash"),
            sanitize_text("text").alias("text"),
        )
        signatures_df = compute_signatures(
            texts_df, similarity.width, similarity.fraction, similarity.counters
        )
        self._signatures = stage(signatures_df)
        self._sets = stage(
            self._signatures.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "bundle")
            .agg(F.count("*").alias("copies"), F.min(_row_key()).alias("first_row"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        self._candidates = stage(
            find_candidate_bundles(
                self._signatures, similarity.fraction, similarity.cell_sets
            )
        )
        bundles_df = self._candidates.select(
            F.explode(F.array("left", "right")).alias("bundle")
        )
        self._members = stage(self._sets.join(bundles_df, "bundle", "left_semi"))

    def classes(self, count_links: bool = False) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, set_id)`` for every document.

        ``component_id`` is the smallest id in the connected component, and ``set_id`` the smallest
        id with the same shingles. ``count_links`` adds ``n_links``, the number of other matching
        documents, including duplicates. This requires verifying every pair in a cluster.
        """
        return self._classified(count_links).select(
            "doc_id",
            "n_shingles",
            F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
            F.coalesce("first_row.doc_id", "doc_id").alias("set_id"),
            *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
        )

    def pairs(self) -> DataFrame:
        """Return ``(left_id, right_id, intersection, union)`` for similar pairs of distinct sets.

        Set ids match those of ``classes``. Unlike that output, this is quadratic in cluster size.
        """
        tiles_df = self._tiles(self._members, self._candidates)
        sorted_ids = F.array_sort(F.array("a", "b"))
        return tiles.find_similar_pairs(tiles_df, self._similarity.fraction).select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "intersection",
            "union",
        )

    def one_of_each(self) -> DataFrame:
        """Deduplicate the input to the lowest-id row of each component, preserving all columns."""
        duplicates_df, (num_rows, num_duplicated_leaders) = stage_with_metric(
            self._classified(count_links=False)
            .filter(F.col("leader").isNotNull())
            .groupBy(
                "doc_id", "text_hash", (_row_key() == F.col("leader")).alias("leads")
            )
            .count()
            .filter(~F.col("leads") | (F.col("count") > 1)),
            F.array(F.count("*"), F.count_if("leads")),
        )
        documents = self._documents
        duplicates_df = tiles.broadcast_if_small(duplicates_df, num_rows)
        join_condition = (
            documents["doc_id"].cast("long").eqNullSafe(duplicates_df["doc_id"])
        )
        join_condition &= F.xxhash64(documents["text"]) == duplicates_df["text_hash"]
        deduplicated_df = documents.join(duplicates_df, join_condition, "left_anti")
        if num_duplicated_leaders:
            leaders_df = documents.join(
                duplicates_df.filter("leads"), join_condition, "left_semi"
            )
            deduplicated_df = deduplicated_df.union(
                leaders_df.dropDuplicates(["doc_id", "text"])
            )
        return deduplicated_df

    def _classified(self, count_links: bool) -> DataFrame:
        """Return the signatures, with set ``first_row`` and component ``leader`` where matched."""
        if count_links:
            verified_df = self._verified(self._members, self._candidates)
        else:
            verified_df = self._enough_for_components()
        linked_df = stage(
            self._sets.join(_find_components(verified_df), "node", "left")
            .join(
                verified_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .select(
                "digest",
                "first_row",
                F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            )
            .filter(F.col("n_links") > 0)
        )
        leaders_df = linked_df.groupBy("component").agg(
            F.min("first_row").alias("leader")
        )
        with_leaders_df = salted_join(linked_df, leaders_df, spread_by="digest")
        lookup_df = with_leaders_df.select("digest", "first_row", "leader", "n_links")
        return salted_join(
            self._signatures.drop("prefix"), lookup_df, spread_by="doc_id"
        )

    def _enough_for_components(self) -> DataFrame:
        """Return verified edges, skipping most redundant ones inside large clusters' cores."""
        loads_df = tiles.estimate_bundle_loads(self._members, self._similarity)
        oversized_df, num_oversized = stage_with_count(
            loads_df.filter(F.col("load") > 1)
        )
        if not num_oversized:
            return self._verified(self._members, self._candidates)
        oversized_pairs_df = (
            self._candidates.join(
                oversized_df.toDF("left", "left_load"), "left", "left"
            )
            .join(oversized_df.toDF("right", "right_load"), "right", "left")
            .filter(F.coalesce("left_load", "right_load").isNotNull())
        )
        prepass_df = self._verified(self._members, oversized_pairs_df, scouting=True)
        remaining = _split_off_cores(
            self._members, self._candidates, _find_components(prepass_df)
        )
        return prepass_df.union(self._verified(*remaining))

    def _verified(
        self, sets_df: DataFrame, pairs_df: DataFrame, scouting: bool = False
    ) -> DataFrame:
        return tiles.find_tile_components(
            self._tiles(sets_df, pairs_df, scouting), self._similarity.fraction
        )

    def _tiles(
        self, sets_df: DataFrame, pairs_df: DataFrame, scouting: bool = False
    ) -> DataFrame:
        assignments_df = tiles.assign_sets_to_tiles(
            sets_df, pairs_df, self._similarity, scouting
        )
        return tiles.fill_tiles(assignments_df, self._texts, self._similarity.width)


def _row_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")


def _find_components(verified_df: DataFrame) -> DataFrame:
    return connected_components(
        verified_df.filter("node != root").select("node", "root")
    )


def _split_off_cores(
    sets_df: DataFrame, candidates_df: DataFrame, components_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each bundle's largest known component into a separate bundle.

    Return the updated sets and candidate pairs, dropping pairs that lie within one component.
    """
    labelled_df = stage(sets_df.join(components_df, "node", "left"))
    sizes_df = (
        labelled_df.dropna(subset="component").groupBy("bundle", "component").count()
    )
    cores_df = stage(
        sizes_df.groupBy("bundle").agg(F.max_by("component", "count").alias("core"))
    )
    core_id = F.when(F.col("component") == F.col("core"), F.col("core"))
    sub_bundle_id = F.col("bundle").cast("long") * 2 + core_id.isNotNull().cast("long")
    with_cores_df = salted_join(labelled_df, cores_df, spread_by="node")
    split_df = stage(
        with_cores_df.withColumns({"core": core_id, "part": sub_bundle_id})
    )

    sub_bundles_df = stage(split_df.select("bundle", "part", "core").distinct())
    pairs_df = (
        candidates_df.join(
            sub_bundles_df.toDF("left", "left_part", "left_core"), "left"
        )
        .join(sub_bundles_df.toDF("right", "right_part", "right_core"), "right")
        .filter("left_part <= right_part AND (left_core = right_core) IS NOT TRUE")
        .selectExpr("left_part AS left", "right_part AS right")
    )
    return split_df.withColumn("bundle", F.col("part")), pairs_df
