"""Tests for running a corpus query from the command line."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tillhouse.llm import __main__ as command_line
from tillhouse.llm.token_store import read_token_store


def test_query_writes_output_and_persists_token_store(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = tmp_path / "result"
    store_path = tmp_path / "store"
    options = [
        f"--source={tiny_dir}",
        f"--output={output_path}",
        f"--store={store_path}",
    ]
    with pytest.raises(SystemExit):
        command_line.main(["score_quality", *options])
    command_line.main(["store_token_ids", *options])
    assert (
        len(pq.read_table(output_path))
        == read_token_store(spark, str(store_path)).count()
        > 0
    )
