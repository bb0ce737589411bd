"""Table transfers between extracts, warehouses and databases."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from tillhouse.schemas import Table
from tillhouse.sources.scratch import releasing_scratch
from tillhouse.sources.store import RowCounts, Source, Store

log = logging.getLogger(__name__)


@releasing_scratch()
def transfer(
    source: Source, target: Store, tables: Iterable[Table], *, append: bool = False
) -> RowCounts:
    """Copy tables from ``source`` to ``target``, overwriting them unless ``append`` is set."""
    table_dfs = {table: source.read(table) for table in tables}
    row_counts = target.append(table_dfs) if append else target.replace(table_dfs)
    log.info("%s %s", "appended" if append else "wrote", row_counts)
    return row_counts
