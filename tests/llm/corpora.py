"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.session import create_literal_df
from tests.builders import override_spark_conf

SYLLABLES = "ta ri mo len sa ku vi dor ne pa lu sto gre fi an bel".split()

# Column names that the operators add or use internally.
CONFLICTING_COLUMN_NAMES = "score KEPT key rank salt row ids n_words description measures removal document a.b".split()


def generate_text(
    seed: object, n_words: int = 60, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate one line of synthetic sentences, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "a",
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_from_rows(
        spark, [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]
    )


def make_documents_from_rows(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    df = create_literal_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", F.length("text").cast("long"))


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "Éa ÀB 你好。 🙂 x\x00y \x1c İ", None, None),
    (5, generate_text("long", 120_000), "en", "a"),
    (6, generate_text("twice"), "en", "a"),
    (6, generate_text("twice"), "en", "a"),
    (6, generate_text("same id"), "de", "b"),
    (None, generate_text("no id"), "en", "a"),
    (-7, generate_text("twice"), "en", "a"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return make_documents_from_rows(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each doc_id to a tuple of the given columns, or to a scalar if only one column is given."""
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in df.select("doc_id", *columns).collect()
    }


def simulate_cluster(spark: SparkSession) -> AbstractContextManager:
    """Keep small datasets spread across many tasks and Arrow batches, and disable automatic broadcast joins."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    return override_spark_conf(spark, overrides)
