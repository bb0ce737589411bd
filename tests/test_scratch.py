"""Tests that scratch tables are deleted as soon as a job is done with them, and nothing else is."""

from __future__ import annotations

import pytest

from tests.support import create_session
from tillhouse.catalog import discover_queries
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import release, releasing_scratch, stage


@pytest.fixture
def own_scratch(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return create_session(
        spark, {**allow_core_confs, "spark.checkpoint.dir": str(tmp_path)}
    )


def test_context_manager_releases_only_tables_staged_by_its_threads(
    own_scratch, tmp_path
):
    prestaged_df = stage(own_scratch.range(3))
    own_scratch.range(2).write.parquet(str(tmp_path / "given"))
    external_df = own_scratch.read.parquet(str(tmp_path / "given"))
    with releasing_scratch():
        run_concurrently(
            own_scratch, lambda num_rows: stage(own_scratch.range(num_rows)), [1, 2]
        )
        assert len(list(tmp_path.glob("*/stage-*"))) == 3
        release(external_df, prestaged_df.select("id"))
    assert len(list(tmp_path.glob("*/stage-*"))) == 1
    assert (prestaged_df.count(), external_df.count()) == (3, 2)


def test_refresh_cleans_up_scratch_tables(own_scratch, tiny_dir, tmp_path):
    assert discover_queries()["refresh_warehouse"](own_scratch, tiny_dir).count() == 14
    assert not list(tmp_path.glob("*/stage-*"))
