"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapehouse.llm.batches import Columns, annotate
from tapehouse.llm.frames import sanitize_text
from tapehouse.llm.subwords import Vocabulary
from tapehouse.session import create_literal_df, materialize_to_table
from tapehouse.sources import files
from tapehouse.sources.layout import spread_over_folders

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
_DELTAS_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"

# The journal is hash-partitioned by document id so that a small batch reads only some of the partitions.
_NUM_BUCKETS = 64


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``n_bytes`` for the full text (0 if null or empty), plus ``tokenizer_version``.

    Each row is counted independently. Existing columns with these names are overwritten.
    """

    def count_batch(texts: pa.StringArray) -> Columns:
        return {"n_tokens": np.diff(vocabulary.encoder().encode(texts)[1])}

    extra_columns = {
        "n_bytes": F.octet_length(sanitize_text()).cast("long"),
        "tokenizer_version": F.lit(vocabulary.version),
    }
    return annotate(docs, count_batch, "n_tokens long").withColumns(extra_columns)


class _Commit(NamedTuple):
    number: str
    batch: str
    attempt: str


@dataclass(frozen=True)
class TokenLedger:
    """A directory holding a journal of signed per-document deltas and a snapshot of the totals after each batch.

    Commits are atomic and idempotent. Each batch writes its deltas and new totals to its own directory, then creates a
    commit marker. Readers only see batches with a marker, so a partial write has no effect, and an already committed
    batch id is skipped. Concurrent writers are not supported.

    Null sources, languages and versions form their own groups. Extra columns are ignored. An empty batch is committed
    and leaves the totals unchanged.
    """

    spark: SparkSession
    folder: str

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per group after batch ``as_of`` (default: the latest).

        Groups whose sums are all 0 are omitted. Raises ``KeyError`` for an unknown batch.
        """
        commits = self._commits()
        selected = (
            commits[-1:]
            if as_of is None
            else [commit for commit in commits if commit.batch == _hash_batch_id(as_of)]
        )
        if as_of is not None and not selected:
            raise KeyError(as_of)
        return self._read(selected, "totals", _TOTALS_SCHEMA)

    def journal(self, docs: DataFrame | None = None) -> DataFrame:
        """Return all committed deltas, or only those in the buckets that ``docs`` hash to.

        Summing the full journal by group gives the totals. Deltas up to the latest :meth:`compact` are already
        aggregated by document and group.
        """
        buckets = (
            range(_NUM_BUCKETS)
            if docs is None
            else docs.agg(F.collect_set(_bucket())).first()[0]
        )
        return self._read(
            self._journal_parts() if buckets else [],
            f"deltas/bucket={files.build_names_glob(buckets)}",
            _DELTAS_SCHEMA,
        )

    def is_committed(self, batch_id: str) -> bool:
        """Return whether a batch with this id has been committed."""
        return any(
            commit.batch == _hash_batch_id(batch_id) for commit in self._commits()
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Upsert the documents in ``counts`` (from :func:`count_tokens`) and delete the ids in ``deleted``.

        The upsert key is the document id and tokenizer version, regardless of source or language. A delete reverses an
        id's previous counts across all versions and is a no-op for an unknown id; an id in both DataFrames keeps only
        its new counts. Rows in one batch with duplicate or null ids are all counted, and are later replaced or deleted
        together. No text is re-read: previous counts come from the journal buckets for these ids. Returns False
        without making changes if the batch was already committed.
        """
        if self.is_committed(batch_id):
            return False
        empty_df = create_literal_df(self.spark, [], _DELTAS_SCHEMA)
        upserts = (
            empty_df
            if counts is None
            else materialize_to_table(
                _compute_net_deltas(counts.withColumn("n_docs", F.lit(1))),
                "token-counts",
            )
        )
        deleted_ids = (empty_df if deleted is None else deleted).select(
            F.col("doc_id").cast("long")
        )
        return self.commit_deltas(
            batch_id, upserts.unionByName(self._reversals(upserts, deleted_ids))
        )

    def commit_deltas(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply signed ``n_docs``, ``n_tokens`` and ``n_bytes`` deltas per ``doc_id`` and group; null deltas count as 0.

        Intended for feeds that already know the previous counts: only the batch and the latest totals are read.
        Returns False without making changes if the batch was already committed.
        """
        if self.is_committed(batch_id):
            return False
        commit = _Commit(
            f"{len(self._commits()):012d}", _hash_batch_id(batch_id), uuid.uuid4().hex
        )
        self._write_deltas(commit, deltas)
        changes = self._read([commit], "deltas/bucket=*", _DELTAS_SCHEMA).drop("doc_id")
        _aggregate_nonzero_totals(
            self.totals().unionByName(changes), *GROUP_COLUMNS
        ).write.parquet(self._path(commit, "totals"))
        files.make_marker(self.spark, f"{self.folder}/commits/{'-'.join(commit)}")
        return True

    def compact(self) -> None:
        """Aggregate the journal into current per-document counts so that later batches need not scan the full history.

        Every batch's totals and all committed batch ids are preserved. Like a batch, a compaction only takes effect
        once its marker is written, so a partial write has no effect. A no-op if no batch has been committed since the
        last compaction.
        """
        segments = self._journal_parts()
        if len(segments) > 1:
            compaction = segments[-1]._replace(attempt=uuid.uuid4().hex)
            self._write_deltas(compaction, self.journal())
            files.make_marker(
                self.spark, f"{self.folder}/compactions/{'-'.join(compaction)}"
            )

    def _write_deltas(self, commit: _Commit, deltas: DataFrame) -> None:
        partitioned = spread_over_folders(
            _compute_net_deltas(deltas).withColumn("bucket", _bucket()), ["bucket"]
        )
        partitioned.write.partitionBy("bucket").parquet(self._path(commit, "deltas"))

    def _reversals(self, upserts: DataFrame, deleted_ids: DataFrame) -> DataFrame:
        """Return negated journal rows for the documents that a batch updates or deletes."""
        version = F.struct("tokenizer_version")
        upsert_keys = upserts.select(
            _null_safe_id_key(),
            version.alias("version"),
            F.lit(False).alias("is_deleted"),
        )
        affected_keys = (
            upsert_keys.unionByName(
                deleted_ids.select(
                    _null_safe_id_key(), F.lit(True).alias("is_deleted")
                ),
                allowMissingColumns=True,
            )
            .groupBy("key")
            .agg(
                F.collect_set("version").alias("versions"),
                F.bool_or("is_deleted").alias("is_deleted"),
            )
        )
        prior_deltas = (
            self.journal(deleted_ids.union(upserts.select("doc_id")))
            .select("*", _null_safe_id_key())
            .join(affected_keys, "key")
        )
        stale_deltas = prior_deltas.where(
            F.col("is_deleted") | F.array_contains("versions", version)
        )
        return stale_deltas.select(
            "doc_id", *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in MEASURES)
        )

    def _commits(self) -> list[_Commit]:
        return self._marked("commits")

    def _journal_parts(self) -> list[_Commit]:
        """Return the latest compaction, if any, and the batches committed after it."""
        last_compaction = self._marked("compactions")[-1:]
        compacted_through = last_compaction[0].number if last_compaction else ""
        return last_compaction + [
            commit for commit in self._commits() if commit.number > compacted_through
        ]

    def _marked(self, marker_dir: str) -> list[_Commit]:
        markers = files.matches(self.spark, f"{self.folder}/{marker_dir}/[0-9]*")
        return sorted(
            _Commit(*marker.rpartition("/")[2].split("-")) for marker in markers
        )

    def _path(self, commit: _Commit, table: str) -> str:
        return f"{self.folder}/batches/{commit.number}-{commit.attempt}/{table}"

    def _read(self, commits: list[_Commit], table: str, schema: str) -> DataFrame:
        paths = [
            path
            for commit in commits
            for path in files.matches(self.spark, self._path(commit, table))
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )


def _hash_batch_id(batch_id: str) -> str:
    return sha256(batch_id.encode()).hexdigest()


def _bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_NUM_BUCKETS))


def _null_safe_id_key() -> Column:
    """Wrap ``doc_id`` in a struct to get a null-safe join key."""
    return F.struct("doc_id").alias("key")


def _compute_net_deltas(deltas: DataFrame) -> DataFrame:
    typed_deltas = deltas.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(_DELTAS_SCHEMA)
        )
    )
    return _aggregate_nonzero_totals(typed_deltas, "doc_id", *GROUP_COLUMNS)


def _aggregate_nonzero_totals(df: DataFrame, *keys: str) -> DataFrame:
    sums = df.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES)
    )
    return sums.where(F.greatest(*map(F.abs, MEASURES)) > 0)
