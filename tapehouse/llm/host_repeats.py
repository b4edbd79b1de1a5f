"""Find token runs (n-grams) shared by many pages of a host, using suffix arrays over bounded bins of pages.

Small hosts share a bin, while a large host is partitioned across several. Counts still cover the whole host: a run
that meets a support threshold over all its pages must meet it in at least one bin (Savasere, Omiecinski and Navathe,
1995). Each bin's suffix array therefore generates candidates, which are then counted across all of the host's bins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import Columns, map_cogroups, map_groups
from tapehouse.llm.skew import NUM_SALTS, hash_salt
from tapehouse.llm.suffix_array import count_owners, count_ngram_owners
from tapehouse.llm.words import TokenizedBatch, mix64
from tapehouse.session import materialize_to_table

_RUN_COLUMNS = ["host", "host_pages", "run"]
_RUN_SCHEMA = "host long, host_pages long, run long"


@dataclass(frozen=True)
class RepeatRules:
    """Thresholds for detecting repeated runs.

    A run of ``min_tokens`` consecutive words or tags is repeated if it occurs on at least two pages and on at least
    ``min_share`` of a host's pages.

    ``bin_pages`` is the approximate number of pages per suffix array. It does not affect results, but should be
    several times ``1 / min_share``, or nearly every run of a large host becomes a candidate. Page counts are broadcast
    for up to ``max_broadcast_hosts`` large hosts; above that, a salted join is used instead.
    """

    min_tokens: int = 5
    min_share: float = 0.02
    bin_pages: int = 400
    max_broadcast_hosts: int = 2_000_000


class TokenStream:
    """The concatenated tag and word tokens of a batch of pages.

    ``page`` and ``block`` hold each token's page and block index. ``starts`` holds the offsets with at least
    ``length`` tokens left in the page, and ``runs`` holds a 64-bit hash of the host and the ``length`` tokens at each.
    """

    def __init__(self, pages: pa.Table, length: int):
        blocks = pages["blocks"].combine_chunks()
        tags, texts = (blocks.flatten().field(name) for name in ("tags", "text"))
        interleaved_indices = np.arange(2 * len(tags)).reshape(2, -1).T.ravel()
        self._words = TokenizedBatch(
            pa.concat_arrays([tags, texts]).take(interleaved_indices)
        )
        self.block, self.is_word = self._words.owner >> 1, (
            self._words.owner & 1
        ).astype(bool)
        self.page = pc.list_parent_indices(blocks).to_numpy()[self.block]
        self.hosts = pages["host"].to_numpy()

        vocabulary = self._words.vocabulary.to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )[self._words.index]
        n_starts = max(len(token_hashes) - length + 1, 0)
        run_hashes = self.hosts.view(np.uint64)[self.page[:n_starts]]
        for offset in range(length):
            run_hashes = mix64(run_hashes + token_hashes[offset : offset + n_starts])
        self.starts = np.flatnonzero(self.page[:n_starts] == self.page[length - 1 :])
        self.runs = run_hashes[self.starts].view(np.int64)

    def tokens(self) -> np.ndarray:
        """Return token ids that are disjoint across hosts, so each host has its own range of the suffix array."""
        host_indices = np.unique(self.hosts, return_inverse=True)[1]
        return host_indices[self.page] * len(self._words.vocabulary) + self._words.index

    def find(self, runs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and the index into ``runs`` for every occurrence of the given runs."""
        run_indices = (
            pc.index_in(self.runs, runs).fill_null(-1).to_numpy().astype(np.int64)
        )
        return self.starts[run_indices >= 0], run_indices[run_indices >= 0]


class HostBins:
    """Partitions pages into bins by their ``host`` and ``page`` hashes."""

    def __init__(self, pages: DataFrame, rules: RepeatRules):
        self._rules = rules
        host_sizes_df = materialize_to_table(
            pages.groupBy("host").agg(F.count_distinct("page").alias("host_pages")),
            "hosts",
        )
        is_large = (size := F.col("host_pages")) > rules.bin_pages
        self._large = host_sizes_df.where(is_large)
        self._n_large, n_small_host_pages = host_sizes_df.agg(
            F.count_if(is_large), F.sum(F.when(~is_large, size))
        ).first()
        self._shared_bins = math.ceil((n_small_host_pages or 1) / rules.bin_pages)

    def deal(self, pages: DataFrame) -> DataFrame:
        """Add each page's ``bin``, and ``host_pages`` for multi-bin hosts. Rows with the same ``page`` share a bin."""
        if self._n_large <= self._rules.max_broadcast_hosts:
            joined_df = pages.join(F.broadcast(self._large), "host", "left")
        else:
            salted_hosts_df = self._large.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
            )
            joined_df = (
                pages.withColumn("salt", hash_salt("page"))
                .join(salted_hosts_df, ["host", "salt"], "left")
                .drop("salt")
            )
        return joined_df.withColumn("bin", self._bin(F.pmod("page", self._n_bins())))

    def repeated_runs(self, binned_df: DataFrame) -> DataFrame:
        """Return every repeated ``run`` of the hosts in each ``bin``, with its ``n_pages`` out of ``host_pages``."""
        rules = self._rules
        candidates_df = map_groups(
            binned_df, ["bin"], partial(_find_candidate_runs, rules), _RUN_SCHEMA
        ).distinct()
        counts_df = map_cogroups(
            binned_df,
            self._to_every_bin(candidates_df),
            "bin",
            partial(_count_candidate_runs, rules),
            f"{_RUN_SCHEMA}, n long",
        )
        totals_df = counts_df.groupBy(*_RUN_COLUMNS).agg(F.sum("n").alias("n_pages"))
        min_pages = F.greatest(F.lit(2), rules.min_share * F.col("host_pages"))
        return self._to_every_bin(totals_df.where(F.col("n_pages") >= min_pages))

    def _n_bins(self) -> Column:
        return F.ceil(F.col("host_pages") / self._rules.bin_pages)

    def _bin(self, bin_idx: Column) -> Column:
        shared_bin = F.pmod("host", F.lit(self._shared_bins))
        return F.when(self._n_bins() > 1, F.xxhash64("host", bin_idx)).otherwise(
            shared_bin
        )

    def _to_every_bin(self, runs_df: DataFrame) -> DataFrame:
        exploded_df = runs_df.withColumn(
            "number", F.explode(F.sequence(F.lit(0), self._n_bins() - 1))
        )
        return exploded_df.withColumn("bin", self._bin(F.col("number"))).drop("number")


def _deduplicate_pages(pages: pa.Table) -> pa.Table:
    return pages.take(np.unique(pages["page"].to_numpy(), return_index=True)[1])


def _find_candidate_runs(rules: RepeatRules, pages: pa.Table) -> Columns:
    """Return the runs that meet ``min_share`` among a host's pages in this bin."""
    stream = TokenStream(_deduplicate_pages(pages), rules.min_tokens)
    total_host_pages = pages["host_pages"][0].as_py()
    starts, n_pages = count_ngram_owners(stream.tokens(), stream.page, rules.min_tokens)
    _, host_indices, host_sizes = np.unique(
        stream.hosts, return_inverse=True, return_counts=True
    )
    local_host_pages = host_sizes[host_indices][stream.page[starts]]
    is_frequent = n_pages >= np.maximum(
        np.floor(rules.min_share * local_host_pages), 1 if total_host_pages else 2
    )
    starts = starts[is_frequent]
    return {
        "host": stream.hosts[stream.page[starts]],
        "host_pages": np.maximum(local_host_pages[is_frequent], total_host_pages or 0),
        "run": stream.runs[np.searchsorted(stream.starts, starts)],
    }


def _count_candidate_runs(
    rules: RepeatRules, pages: pa.Table, proposed: pa.Table
) -> Columns:
    stream = TokenStream(_deduplicate_pages(pages), rules.min_tokens)
    starts, run_indices = stream.find(proposed["run"])
    return {
        **{name: proposed[name] for name in _RUN_COLUMNS},
        "n": count_owners(run_indices, stream.page[starts], len(proposed)),
    }
