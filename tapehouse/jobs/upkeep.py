"""Compact the small load folders of a change log while preserving its history.

Every news or mirror load adds a folder that later reads must list and open. A stream adds one per micro-batch and, as
the table's only writer, leaves no window for a separate compaction job. Compaction therefore runs as part of the load.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from tapehouse.session import run_concurrently
from tapehouse.sources import Warehouse

MIN_LOADS_PER_MERGE = 12

logger = logging.getLogger(__name__)


def select_loads_to_merge(sizes: Mapping[str, int], min_loads: int) -> list[str]:
    """Select as many of the smallest loads as possible such that none holds more than half of their total rows.

    Return an empty list if fewer than ``min_loads`` qualify. Each merge at least doubles the size of the load
    containing a row, so with ``n`` rows, no row is rewritten more than ``log2(n)`` times. A log with nothing to merge
    has at most ``min_loads + log2(n)`` loads.
    """
    loads_by_size = sorted(sizes, key=sizes.get)
    n_selected = cumulative_rows = 0
    for n_loads, load in enumerate(loads_by_size, 1):
        if n_loads >= min_loads and sizes[load] <= cumulative_rows:
            n_selected = n_loads
        cumulative_rows += sizes[load]
    return loads_by_size[:n_selected]


def merge_small_loads(store: Warehouse, name: str) -> None:
    """Compact the small loads of a table and its associated logs in one commit. Query results are unchanged.

    Sizes come from the commit record, so a call with nothing to merge lists no folders and starts no Spark jobs.
    """
    log_sizes = store.last_commit(name).loads
    to_merge = {
        log: loads
        for log, sizes in log_sizes.items()
        if (loads := select_loads_to_merge(sizes, MIN_LOADS_PER_MERGE))
    }
    with store.one_commit() as staged:
        row_counts = run_concurrently(
            store.spark, lambda log: staged.merge_loads(log, to_merge[log]), to_merge
        )
    for (log, loads), n_rows in zip(to_merge.items(), row_counts, strict=True):
        logger.info("merged %d loads of %s with %d rows", len(loads), log, n_rows)
        if (n_committed := sum(log_sizes[log][load] for load in loads)) != n_rows:
            logger.warning(
                "the merged loads of %s held %d rows, but %d were committed",
                log,
                n_rows,
                n_committed,
            )
