"""Tests that results are unchanged when tasks fail after producing output and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.store_token_ids, queries.link_similar_documents],
    ids=["store", "join"],
)
def test_task_retries_are_idempotent(spark, tiny_dir, monkeypatch, query):
    expected = query(spark, tiny_dir).collect()
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return original_map_in_arrow(df, fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(query(spark, tiny_dir).collect(), expected)
