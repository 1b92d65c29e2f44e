"""Exactly-once micro-batch commits into versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from strongroom.sources.tables import TableStore

BATCH_MARK = "batch:"


def committed_batch(store: TableStore, table: str) -> int:
    """The last micro-batch id committed to ``table``, or -1."""
    if not store.exists(table):
        return -1
    mark = store.last_mark(table)
    if mark is None or not mark.startswith(BATCH_MARK):
        return -1
    return int(mark[len(BATCH_MARK):])


def batch_mark(batch_id: int) -> str:
    return f"{BATCH_MARK}{batch_id}"


def idempotent(store: TableStore, table: str,
               write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` writer so a replayed batch id is skipped.

    The writer must commit its rows with ``mark=batch_mark(batch_id)`` in the
    same commit, which makes the rows and the progress one atomic step.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, table):
            return
        write(batch, batch_id)
    return run
