"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.support import create_df
from tillhouse.catalog import discover_queries
from tillhouse.incremental import repair
from tillhouse.operators import joins
from tillhouse.schemas import DIM_PRODUCTS, DIMENSION_TABLES, RAW_SALES, STAR_TABLES
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.star.entities import ENTITIES, STORE
from tillhouse.streaming.sales import member_line_counts, star_load

QUERIES = discover_queries()


@pytest.fixture
def plan_of(cluster_like, tiny_dir, capsys):
    def get_plan(name: str) -> str:
        QUERIES[name](cluster_like, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("clean_keyed_sales", 0),
        ("build_fact_sales", 1),
        ("build_dim_dates", 1),
        ("validate_sale_lines", 1),
        ("repeated_raw_rows", 1),
        ("product_rating_reviews", 1),
    ],
)
def test_final_plan_has_one_scan_and_at_most_one_shuffle(plan_of, name, expected):
    plan = plan_of(name)
    assert (len(get_scanned_columns(plan)), count_shuffles(plan)) == (1, expected)


def test_scans_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of("build_dim_stores")) == [set(STORE.identity)]
    assert get_scanned_columns(plan_of("report_time_sales")) == [
        {"date_key", "sale_quantity", "sale_total_price"},
        {"date_key", "date"},
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_dimension_build_hash_aggregates_before_sort_and_key_generation(
    plan_of, entity
):
    plan = plan_of(f"build_{entity.table.name}")
    plan_details = plan[plan.index("\n(1) Scan") :]
    before_agg, first_agg = re.split(r"(\w*Aggregate)", plan_details)[:2]
    assert (
        first_agg == "HashAggregate"
        and "Sort" not in before_agg
        and "sha2" not in before_agg
    )


def test_small_batch_prefilters_dimension_without_shuffle(
    cluster_like, capsys, monkeypatch
):
    dimension = cluster_like.range(10**6)
    batch = cluster_like.range(-2, 3)
    filtered_df = joins.prefilter_dimension(dimension, batch, batch_rows=5)
    assert sorted(filtered_df.collect()) == [(0,), (1,), (2,)]
    filtered_df.explain("formatted")
    assert count_shuffles(capsys.readouterr().out) == 0
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 4)
    assert joins.prefilter_dimension(dimension, batch, batch_rows=5) is dimension


@pytest.mark.parametrize(("lines", "is_narrowed"), [(2, True), (500, False)])
def test_micro_batch_builds_members_once_and_prefilters_only_larger_dimensions(
    cluster_like, tiny_dir, tmp_path, capsys, monkeypatch, lines, is_narrowed
):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    warehouse.copy_from(Extract(cluster_like, tiny_dir), DIM_PRODUCTS)

    def explain_and_write(tables):
        tables[DIM_PRODUCTS].explain()
        return Warehouse.write(warehouse, tables)

    monkeypatch.setattr(warehouse, "write", explain_and_write)
    star_load().commit(
        create_df(cluster_like, RAW_SALES, [{}] * lines), warehouse, Batch("feed")
    )
    plan = capsys.readouterr().out
    assert (plan.count("Window ["), "LeftSemi" in plan) == (1, is_narrowed)


def test_single_count_sizes_micro_batch_and_materializes_cache(
    spark, warehouse, monkeypatch
):
    batch_df = create_df(spark, RAW_SALES, [{}, {}])
    original_count, cache_states = batch_df.count, []

    def spy_count():
        cache_states.append(batch_df.is_cached)
        return original_count()

    monkeypatch.setattr(batch_df, "count", spy_count)
    star_load().commit(batch_df, warehouse, Batch("feed"))
    assert cache_states == [True] and not batch_df.is_cached


def test_member_line_counts_scans_fact_table_once(spark, tiny_dir, warehouse, capsys):
    warehouse.copy_from(Extract(spark, tiny_dir), *STAR_TABLES)
    member_line_counts(warehouse).explain("formatted")
    keys = [table.key for table in DIMENSION_TABLES]
    assert get_scanned_columns(capsys.readouterr().out) == [
        *({key} for key in keys),
        set(keys),
    ]


def test_attribute_conflicts_partition_by_value_without_shuffling_hex_keys_or_names(
    plan_of,
):
    plan = plan_of("dimension_attribute_conflicts")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffle_inputs) == 2 and "Broadcast" not in plan
    assert not {"entity", "member_key", "attribute"} & set(
        re.findall(r"(\w+)#", str(shuffle_inputs))
    )
    assert re.search(r"hashpartitioning\(.*\bvalue#", plan)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(sale_date)]" in plan_of("build_dim_dates")


def test_sale_key_generation_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of("build_fact_sales")


@pytest.mark.parametrize(
    "name", ["flatten_star", "sales_cube", "reconcile_report_totals"]
)
def test_dimension_joins_respect_broadcast_threshold(plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_backfill_does_not_broadcast_existing_keys(
    spark, awkward_dir, capsys, monkeypatch
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(repair, "stage", explain_and_stage)
    QUERIES["restore_missing_members"](spark, awkward_dir).explain()
    plans = capsys.readouterr().out
    assert "LeftAnti" in plans and "LeftOuter" in plans and "Broadcast" not in plans
