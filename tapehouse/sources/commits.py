"""Commit records that make the writes of a run atomic.

A run never modifies files visible to readers. A small partition has two slots and is rewritten into the inactive
one; a large table gets a new load directory. Either becomes visible only once the owning table's commit record
references it. Commits alternate between two files, so a torn write leaves the previous commit intact.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tapehouse.sources import files

SLOT, LOAD = "slot", "load"


@dataclass(frozen=True)
class Commit:
    """Committed state: the active slot per partition path, and each table's loads, row counts and open-schema columns.

    ``batch`` identifies the last applied streaming batch, so that replays can be detected.
    """

    slots: Mapping[str, int] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    loads: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    batch: str | None = None
    number: int = 0

    def spare_slot(self, partition: str) -> int:
        """Return the partition's inactive slot, which can be written without affecting readers."""
        return 1 if self.slots.get(partition) == 0 else 0

    def then(self, change: Commit) -> Commit:
        """Return the next commit, formed by merging ``change`` into this one."""
        merged = (
            {**getattr(self, attr), **getattr(change, attr)}
            for attr in ("slots", "columns", "loads")
        )
        return Commit(*merged, change.batch or self.batch, self.number + 1)


def read_commit(spark: SparkSession, path_prefix: str) -> Commit:
    """Return the latest valid commit, or an empty commit if there is none."""
    commits = [Commit()]
    for path in files.matches(spark, f"{path_prefix}.[01].json"):
        try:
            commits.append(Commit(**json.loads(files.read_text(spark, path))))
        except json.JSONDecodeError:
            continue
    return max(commits, key=lambda commit: commit.number)


def write_commit(spark: SparkSession, path_prefix: str, change: Commit) -> None:
    """Apply ``change`` to the latest commit and persist the result."""
    commit = read_commit(spark, path_prefix).then(change)
    files.write_text(
        spark, f"{path_prefix}.{commit.number % 2}.json", json.dumps(asdict(commit))
    )
