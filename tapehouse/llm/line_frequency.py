"""Quality rules: remove lines shared by many documents of a host, then flag documents with too little content left.

Uses only built-in Spark expressions. Counting lines shuffles only hashes, and the texts are shuffled
only if the caller uses ``clean_text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import join_lookup, unique_column_name, sanitize_text
from tapehouse.llm.skew import explode_salt_mask, hash_salt, collect_salt_mask
from tapehouse.llm.text_stats import evaluate_once, compute_text_stats, split_words
from tapehouse.session import materialize_to_table

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Matches any non-alphanumeric sequence except a single space, which is already normalized.
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]{2,}|[^\p{L}\p{M}\p{N} ]"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for :func:`apply_line_rules`.

    A line is removed if it occurs in more than ``max_documents`` of its host's documents and in more than
    ``max_host_share`` of them. The first threshold protects small hosts, and the second scales with host size.
    """

    max_documents: int = 10
    max_host_share: float = 0.01
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 70


def apply_line_rules(
    docs: DataFrame, host: Column | str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Remove each host's boilerplate lines and run quality checks on every document.

    Lines are compared after normalizing case, numbers, punctuation and whitespace. ``host`` is
    a column or an expression, such as ``try_parse_url(url, 'HOST')``.

    Adds the counts from :func:`~tapehouse.llm.text_stats.compute_text_stats` for the original text, plus:

    - ``clean_text``, ``n_removed_lines`` and ``n_removed_words``;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``depleted``: lines were removed, leaving too few words or too small a fraction of them;
    - ``kept``: neither flag is set.

    Duplicate rows and texts count as one document, so duplication alone never causes a removal; each still gets an
    output row. A line counts once per document, and lines with no letters or digits are never removed. A count equal
    to a threshold passes. Null hosts are grouped as one host. A null or empty text has no words, fails the checks and
    is left unchanged. Ids may be null or duplicated, texts are never truncated, and empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    host_hash = F.xxhash64(host)
    text_key = F.struct(
        host_hash.alias("host"), F.xxhash64(sanitize_text()).alias("text_hash")
    )
    salted_key = F.struct(text_key.alias("text_key"), hash_salt("doc_id").alias("salt"))
    removals_df = _find_lines_to_remove(_deduplicate_texts(docs, text_key), rules)

    stats_col = unique_column_name(docs, "measures")
    removal_col = unique_column_name(docs, "removal")
    # Use a generator (explode) so Spark does not recompute the stats when filtering on the quality flags.
    stats_df = docs.withColumn(
        stats_col, F.explode(F.array(compute_text_stats(sanitize_text())))
    )
    stats = F.col(stats_col)
    removal = F.col(removal_col)
    n_words = stats["n_words"]
    n_removed = F.coalesce(removal["n_words"], F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < rules.min_words) | (
        100 * n_removed > rules.max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_few_remaining
    result_columns = {
        "clean_text": F.when(removal.isNull(), F.col("text")).otherwise(
            _remove_lines(removal["places"])
        ),
        "n_removed_lines": F.coalesce(F.array_size(removal["places"]), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed,
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    joined_df = join_lookup(
        stats_df,
        salted_key,
        materialize_to_table(removals_df, "line-removals"),
        removal_col,
    )
    return joined_df.withColumns(
        {name: stats[name] for name in _METRIC_COLUMNS} | result_columns
    ).drop(stats_col, removal_col)


def _describe_line(line: Column) -> Column:
    normalized = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), _SEPARATORS, " "), "[0-9]+", "0"
        )
    )
    line_hash = evaluate_once(
        normalized, lambda text: F.when(text != "", F.xxhash64(text))
    )
    return F.struct(
        line_hash.alias("line_hash"), F.size(split_words(line)).alias("n_words")
    )


def _deduplicate_texts(docs: DataFrame, text_key: Column) -> DataFrame:
    """Return one row per host and text, with per-line hashes and word counts and a salt mask of its duplicates."""
    lines = F.transform(F.split(sanitize_text(), "\n"), _describe_line)
    salted_df = docs.select(
        text_key.alias("text_key"),
        lines.alias("lines"),
        hash_salt("doc_id").alias("salt"),
    )
    return materialize_to_table(
        salted_df.groupBy("text_key", "lines").agg(
            collect_salt_mask(F.col("salt")).alias("copies")
        ),
        "line-hashes",
    )


def _find_lines_to_remove(texts_df: DataFrame, rules: LineRules) -> DataFrame:
    """Build a lookup from salted text key to the positions and total word count of that text's frequent lines."""
    host = F.col("text_key.host")
    lines_df = (
        texts_df.select(
            "text_key", "copies", F.posexplode("lines").alias("place", "line")
        )
        .select(
            "text_key",
            "copies",
            "place",
            "line.*",
            host,
            hash_salt("text_key").alias("salt"),
        )
        .where(F.col("line_hash").isNotNull())
    )
    removal = F.struct(
        F.sort_array(F.collect_list("place")).alias("places"),
        F.sum("n_words").alias("n_words"),
    )
    return (
        lines_df.join(
            _find_frequent_lines(texts_df, rules),
            ["host", "line_hash", "salt"],
            "left_semi",
        )
        .groupBy("text_key", "copies")
        .agg(removal.alias("value"))
        .withColumn("salt", explode_salt_mask("copies"))
        .select(F.struct("text_key", "salt").alias("key"), "value")
    )


def _find_frequent_lines(texts_df: DataFrame, rules: LineRules) -> DataFrame:
    """Return the lines that exceed both frequency thresholds, with one row per salt of the texts containing them."""
    texts_df = texts_df.select(
        "text_key.host", "lines", hash_salt("text_key").alias("salt")
    )
    salt_mask = collect_salt_mask(F.col("salt")).alias("salts")
    host_counts_df = (
        texts_df.groupBy("host")
        .agg(F.count("*").alias("of_host"), salt_mask)
        .where(F.col("of_host") > rules.max_documents)
        .select("host", "of_host", explode_salt_mask("salts").alias("salt"))
    )
    return (
        texts_df.select(
            "host",
            "salt",
            F.explode(F.array_distinct("lines.line_hash")).alias("line_hash"),
        )
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("documents"), salt_mask)
        .where(F.col("documents") > rules.max_documents)
        .withColumn("salt", explode_salt_mask("salts"))
        .join(host_counts_df, ["host", "salt"])
        .where(F.col("documents") > rules.max_host_share * F.col("of_host"))
        .select("host", "line_hash", "salt")
    )


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    return evaluate_once(F.split(sanitize_text(), "\n"), join_remaining_lines)
