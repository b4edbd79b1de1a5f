"""Data-quality rules for daily bars and adjustment factors.

Rows from multiple tables are checked together and distinguished by ``table_name``. Each check returns
violations: ``table_name``, ``trade_date``, ``rule``, ``n_bad`` and an ``example`` as JSON.
:func:`aggregate_findings` aggregates any union of violations into one finding per table, date and rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.logic import decode, null_to_false, matching_labels
from tapehouse.operators.adjust import return_jumps
from tapehouse.operators.arrivals import outer_join_first_arrivals, union_shards

WARN, FAIL = "warn", "fail"
PARTITION_KEY = ["table_name", "trade_date"]
SAMPLE_SIZE = 5

# Violations are hashed into this many buckets, each keeping one example, before the examples are collected.
_SAMPLE_BUCKETS = 1024
_OHLC = ("open", "high", "low", "close")


@dataclass(frozen=True)
class Rule:
    """A named data-quality rule. Row-level rules define their input ``columns`` and a ``violation`` SQL predicate."""

    name: str
    severity: str
    message: str
    columns: tuple[str, ...] = ()
    violation: str | None = None


def _make_positive_rule(name: str, severity: str, *columns: str) -> Rule:
    violation = " OR ".join(f"({column} > 0) IS NOT TRUE" for column in columns)
    return Rule(
        name,
        severity,
        f"{', '.join(columns)} must be present and above zero",
        columns,
        violation,
    )


POSITIVE_PRICES = _make_positive_rule("positive_prices", FAIL, *_OHLC)
POSITIVE_VOL = _make_positive_rule("positive_vol", WARN, "vol")
POSITIVE_AMOUNT = _make_positive_rule("positive_amount", WARN, "amount")
POSITIVE_FACTOR = _make_positive_rule("positive_adj_factor", FAIL, "adj_factor")
OHLC_RELATIONSHIP = Rule(
    "ohlc_relationship",
    FAIL,
    "open and close must lie between low and high",
    _OHLC,
    "high < greatest(open, close, low) OR low > least(open, close)",
)
PCT_CHANGE = Rule(
    "pct_chg_consistency",
    FAIL,
    "pct_chg must follow from close and pre_close",
    ("close", "pre_close", "pct_chg"),
    "pre_close > 0 AND abs((try_divide(close, pre_close) - 1) * 100 - pct_chg) > 0.01D",
)
DUPLICATE_KEY = Rule(
    "duplicate_key", FAIL, "a code must occur once per date", ("ts_code",)
)
FACTOR_JUMP = Rule(
    "adj_factor_jump", WARN, "the factor moved sharply since the code's previous day"
)
FACTOR_COVERAGE = Rule(
    "adjustment_market_coverage", WARN, "too many codes with a bar have no factor"
)
RETURN_JUMP = Rule(
    "adjusted_return_jump", WARN, "the adjusted close moved implausibly far"
)
TABLE_EXISTS = Rule("table_directory_exists", FAIL, "the table has no folder")
MISSING_PARTITION = Rule(
    "missing_partition", WARN, "nothing is stored for an expected date"
)
READABLE = Rule("readable_parquet", FAIL, "a stored file cannot be read as Parquet")
EMPTY_PARTITION = Rule("empty_partition", WARN, "the date's files hold no rows")
REQUIRED_COLUMNS = Rule("required_columns", FAIL, "stored files lack required columns")

BAR_RULES = (
    POSITIVE_PRICES,
    OHLC_RELATIONSHIP,
    POSITIVE_VOL,
    POSITIVE_AMOUNT,
    PCT_CHANGE,
)
RULES = (
    *BAR_RULES,
    *(DUPLICATE_KEY, POSITIVE_FACTOR, FACTOR_JUMP, FACTOR_COVERAGE, RETURN_JUMP),
    *(TABLE_EXISTS, MISSING_PARTITION, READABLE, EMPTY_PARTITION, REQUIRED_COLUMNS),
)


def _as_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _select_violations(
    df: DataFrame, rule: Rule, example: Column | None = None, n_bad: str = "1"
) -> DataFrame:
    return df.select(
        *PARTITION_KEY,
        F.lit(rule.name).alias("rule"),
        F.expr(f"CAST({n_bad} AS bigint) AS n_bad"),
        (F.lit(None).cast("string") if example is None else example).alias("example"),
    )


def check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply row-level rules in one pass, skipping rules whose columns are missing."""
    violations = _explode_violations(df, rules).where("rule IS NOT NULL")
    return violations.selectExpr(*PARTITION_KEY, "rule", "1L AS n_bad", "example")


def _explode_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Emit each row once with a null ``rule``, plus once per violated rule with an ``example``."""
    applicable_rules = [rule for rule in rules if set(rule.columns) <= set(df.columns)]
    example_columns = dict.fromkeys(
        column for rule in applicable_rules for column in rule.columns
    )
    violation_exprs = [
        f"IF({rule.violation}, array('{rule.name}'), array())"
        for rule in applicable_rules
    ]
    exploded = df.withColumn(
        "rule",
        F.expr(
            f"explode(concat({', '.join(['array(string(NULL))', *violation_exprs])}))"
        ),
    )
    return exploded.withColumn(
        "example",
        F.when(F.col("rule").isNotNull(), _as_json("ts_code", *example_columns)),
    )


def aggregate_row_stats(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the statistics for value rules and partition row counts in one scan and shuffle of bars and factors.

    ``factors`` must have the ``table_name`` of the bars they adjust. Per table, code and date, the row with a null
    ``rule`` is as in :func:`align_factors_with_bars`; the others count row-level rule violations. The hashes only
    force the scan to decode every column, so that corruption in any column shows up as missing rows.
    """
    bars = _explode_violations(bars.withColumn("bar_hash", F.hash("*")), BAR_RULES)
    factors = _explode_violations(
        factors.withColumn("factor_hash", F.hash("*")), [POSITIVE_FACTOR]
    )
    join_sides = {
        "bars": (bars, ["close", "bar_hash"]),
        "factors": (factors, ["adj_factor", "factor_hash"]),
    }
    return outer_join_first_arrivals(join_sides, by=["table_name", "rule", "example"])


def check_row_stats(row_stats: DataFrame) -> DataFrame:
    """Return row-level and duplicate-key violations from the ``n_rows`` counts of either bars or factors."""
    return row_stats.where("n_rows > IF(rule IS NULL, 1, 0)").select(
        *PARTITION_KEY,
        F.coalesce("rule", F.lit(DUPLICATE_KEY.name)).alias("rule"),
        F.col("n_rows").alias("n_bad"),
        F.coalesce("example", _as_json("ts_code", "n_rows")).alias("example"),
    )


def check_duplicate_keys(df: DataFrame) -> DataFrame:
    """Report all rows that share a code and date. Null codes are treated as equal."""
    key_counts = df.groupBy(*PARTITION_KEY, "ts_code").agg(F.count("*").alias("n_rows"))
    return _select_violations(
        key_counts.where("n_rows > 1"),
        DUPLICATE_KEY,
        _as_json("ts_code", "n_rows"),
        "n_rows",
    )


def align_factors_with_bars(factors: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the first factor and close per table, code and date, as input for the factor checks.

    ``bars`` must have the ``table_name`` of the factor table that adjusts them.
    """
    return outer_join_first_arrivals(
        {"factors": (factors, ["adj_factor"]), "bars": (bars, ["close"])},
        by=["table_name"],
    )


def check_factor_jumps(aligned: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Report factors whose relative change from the code's previous factor, if positive, exceeds ``threshold``."""
    previous_factor = F.lag("adj_factor").over(
        Window.partitionBy("ts_code", "table_name").orderBy("trade_date")
    )
    jumps = (
        aligned.where("ts_code IS NOT NULL AND n_factors > 0")
        .withColumn("previous", previous_factor)
        .where(
            F.expr("previous > 0")
            & (F.expr("abs(try_divide(adj_factor, previous) - 1)") > threshold)
        )
    )
    return _select_violations(
        jumps, FACTOR_JUMP, _as_json("ts_code", "previous", "adj_factor")
    )


def check_factor_coverage(aligned: DataFrame, min_coverage: float = 0.95) -> DataFrame:
    """Report codes with a bar but no factor, on dates that have factors but fall below ``min_coverage``."""
    with_code = aligned.where("ts_code IS NOT NULL")
    coverage = F.expr(
        "try_divide(count_if(n_bars > 0 AND n_factors > 0), count_if(n_bars > 0))"
    )
    dates = with_code.groupBy(*PARTITION_KEY).agg(
        ((F.sum("n_factors") > 0) & (coverage < min_coverage)).alias("is_thin")
    )
    uncovered = with_code.where("n_factors = 0").join(
        F.broadcast(dates.where("is_thin")), PARTITION_KEY, "left_semi"
    )
    return _select_violations(uncovered, FACTOR_COVERAGE, _as_json("ts_code"))


def check_return_jumps(aligned: DataFrame, threshold: Column | float) -> DataFrame:
    """Report adjusted closes that moved by more than ``threshold``."""
    adjusted_closes = aligned.withColumn(
        "adj_close", F.expr("close * adj_factor")
    ).where("adj_close > 0")
    jumps = return_jumps(adjusted_closes, threshold, by=["table_name"])
    return _select_violations(
        jumps, RETURN_JUMP, _as_json("ts_code", "prev_trade_date", "adjusted_return")
    )


def check_partitions(partition_stats: DataFrame) -> DataFrame:
    """Report partition-level violations, including missing columns, from the result of ``TableSource.inspect``.

    A missing table produces a single violation with a null date.
    """
    conditions = {
        READABLE.name: F.expr("error IS NOT NULL"),
        MISSING_PARTITION.name: F.expr("error IS NULL AND n_rows IS NULL"),
        EMPTY_PARTITION.name: F.expr("n_rows = 0"),
    }
    violations = partition_stats.where("has_table").select(
        *PARTITION_KEY,
        F.explode(matching_labels(conditions)).alias("rule"),
        F.expr("1L AS n_bad"),
        F.when(conditions[READABLE.name], _as_json("error")).alias("example"),
    )
    missing_tables = (
        partition_stats.where("NOT has_table")
        .selectExpr("table_name", "CAST(NULL AS string) AS trade_date")
        .distinct()
    )
    return union_shards(
        [
            violations,
            _select_violations(missing_tables, TABLE_EXISTS),
            check_required_columns(partition_stats),
        ]
    )


def check_required_columns(partition_stats: DataFrame) -> DataFrame:
    """Report readable partitions that lack required columns. ``n_bad`` is the number of missing columns."""
    incomplete = partition_stats.where(
        "n_rows IS NOT NULL AND size(missing_columns) > 0"
    )
    return _select_violations(
        incomplete,
        REQUIRED_COLUMNS,
        _as_json("missing_columns"),
        "size(missing_columns)",
    )


def drop_inapplicable_findings(
    findings: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Drop findings of value rules whose columns the partition lacks, since those ran on null-filled columns."""
    rule_columns = decode(
        "rule", {rule.name: F.lit(list(rule.columns)) for rule in RULES if rule.columns}
    )
    missing_columns = F.broadcast(
        partition_stats.select(*PARTITION_KEY, "missing_columns")
    )
    is_inapplicable = null_to_false(F.arrays_overlap("missing_columns", rule_columns))
    return (
        findings.join(missing_columns, PARTITION_KEY, "left")
        .where(~is_inapplicable)
        .drop("missing_columns")
    )


def aggregate_findings(violations: DataFrame) -> DataFrame:
    """Return one finding per table, date and rule, with ``n_bad`` and a JSON ``sample`` of at most five violations.

    A rule can fail for every row of a date. Counts are exact, but only one example per hash bucket is
    collected, so group sizes are bounded and the sample is deterministic.
    """
    finding_key = (*PARTITION_KEY, "rule")
    return (
        violations.groupBy(*finding_key, F.pmod(F.hash("example"), _SAMPLE_BUCKETS))
        .agg(F.sum("n_bad").alias("n_bad"), F.min("example").alias("example"))
        .groupBy(*finding_key)
        .agg(
            F.sum("n_bad").alias("n_bad"),
            F.sort_array(F.collect_list("example")).alias("examples"),
        )
        .select(
            *finding_key,
            decode("rule", {rule.name: rule.severity for rule in RULES}).alias(
                "severity"
            ),
            "n_bad",
            decode("rule", {rule.name: rule.message for rule in RULES}).alias(
                "message"
            ),
            F.expr(
                f"concat('[', array_join(slice(examples, 1, {SAMPLE_SIZE}), ','), ']') AS sample"
            ),
        )
    )


def summarize_quality(
    targets: DataFrame, partitions: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count readable partitions, their rows, and findings by severity for each target table.

    A table has ``passed`` only if it has at least one partition and no findings.
    """
    combined = union_shards(
        [
            targets,
            partitions.select("table_name", "n_rows"),
            findings.select("table_name", "severity"),
        ]
    )
    return combined.groupBy("table_name").agg(
        F.expr("max(market) AS market"),
        F.expr("count(n_rows) AS n_partitions"),
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("CAST(count(n_rows) > 0 AND count(severity) = 0 AS bigint) AS passed"),
        F.count_if(F.col("severity") == WARN).alias("n_warn"),
        F.count_if(F.col("severity") == FAIL).alias("n_fail"),
    )
