"""Validate financial data responses and merge them into a per-stock mirror table.

Each response corresponds to a request for one stock and one date window. It has an arrival sequence number
``seq``, the requested ``ts_code``, ``win_start`` and ``win_end``, and either an ``error`` or a list of ``records``.
A record may include ``extras``: name-value pairs for columns that appear in only some responses.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.functions.dates import year_of, years_between
from tapehouse.functions.numbers import parse_strict_double
from tapehouse.functions.text import quote_identifier
from tapehouse.operators.arrivals import (
    CODE_AND_DATE,
    keep_first_arrivals,
    union_shards,
)
from tapehouse.operators.conform import cast_columns
from tapehouse.session import materialize

ACCEPTED, UNREADABLE = "accepted", "unreadable"


def classify_responses(responses: DataFrame, range_column: str) -> DataFrame:
    """Add a ``verdict`` to each response: the first match of 'failed', 'bad_code', 'null_date' or 'accepted'."""
    verdict_expr = f"""CASE
        WHEN error IS NOT NULL OR records IS NULL THEN 'failed'
        WHEN exists(records, record -> NOT (record.ts_code <=> ts_code)) THEN 'bad_code'
        WHEN exists(records, record -> record.{range_column} IS NULL) THEN 'null_date'
        ELSE '{ACCEPTED}' END"""
    return responses.withColumn("verdict", F.expr(verdict_expr))


def validate_window(responses: DataFrame, range_column: str) -> DataFrame:
    """Classify responses and filter their records to the requested window, adding ``n_records`` and ``n_kept``.

    All records of a rejected response are dropped.
    """
    in_window = f"verdict = '{ACCEPTED}' AND record.{range_column} BETWEEN win_start AND win_end"
    record_count = F.expr("CAST(coalesce(array_size(records), 0) AS bigint)")
    return (
        classify_responses(responses, range_column)
        .withColumn("n_records", record_count)
        .withColumn("records", F.expr(f"filter(records, record -> {in_window})"))
        .withColumn("n_kept", record_count)
    )


def filter_accepted_responses(responses: DataFrame, range_column: str) -> DataFrame:
    """Return the responses that pass validation and may replace stored data."""
    return (
        classify_responses(responses, range_column)
        .where(F.col("verdict") == ACCEPTED)
        .drop("verdict")
    )


def project_records(responses: DataFrame, columns: Collection[str]) -> DataFrame:
    """Project nested records to ``columns``, keeping each as a struct field if one exists and otherwise as an extra."""
    fields = responses.schema["records"].dataType.elementType.names
    extra_names = set(columns) - set(fields)

    def project_record(record: Column) -> Column:
        selected = [record[name].alias(name) for name in fields if name in columns]
        if extra_names and "extras" in fields:
            selected.append(
                F.filter(
                    record["extras"],
                    lambda extra: _is_in_columns(extra["name"], extra_names),
                ).alias("extras")
            )
        return F.struct(*selected)

    return responses.withColumn("records", F.transform("records", project_record))


def explode_response_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per record, with ``response_seq``, a 1-based ``record_no`` and ``passthrough_cols``."""
    exploded = responses.selectExpr(
        "seq", *passthrough_cols, "posexplode(records) AS (place, record)"
    )
    return exploded.selectExpr(
        "seq AS response_seq",
        "CAST(place + 1 AS bigint) AS record_no",
        *passthrough_cols,
        "record.*",
    )


def replace_window(
    existing: DataFrame | None, accepted: DataFrame, table: Table
) -> DataFrame:
    """Apply ``accepted`` responses to the mirror table in arrival order, each overwriting its date window.

    Responses are not replayed sequentially: a record is kept if and only if no later response for its stock
    covers its date. An empty response therefore deletes its window, duplicate records are preserved, and the
    operation is idempotent. ``accepted`` is read several times, so it should be materialized.
    """
    key_cols = ["ts_code", table.date_column]
    sources = [
        _get_records_in_window(accepted, table),
        *([] if existing is None else [existing]),
    ]
    latest_pulls = _attach_latest_pull_seq(
        union_shards(df.select(*key_cols) for df in sources).distinct(), accepted, table
    )
    added = get_added_records(accepted, latest_pulls, table)
    if existing is None:
        return added
    return union_shards(
        [
            existing.join(
                latest_pulls.where("pull_seq IS NOT NULL"), key_cols, "left_anti"
            ),
            added,
        ]
    )


def _attach_latest_pull_seq(
    dates: DataFrame, accepted: DataFrame, table: Table
) -> DataFrame:
    """Add the ``pull_seq`` of the latest response covering each distinct stock and date, or null if there is none.

    Windows are joined to distinct dates by stock and year, never to individual records.
    """
    windows = (
        accepted.groupBy(F.col("ts_code").alias("pull_code"), "win_start", "win_end")
        .agg(F.max("seq").alias("pull_seq"))
        .withColumn("pull_year", F.explode(years_between("win_start", "win_end")))
    )
    in_window = F.expr(
        f"ts_code = pull_code AND {table.date_column} BETWEEN win_start AND win_end"
    )
    joined = dates.join(
        windows, in_window & (year_of(table.date_column) == F.col("pull_year")), "left"
    )
    return joined.groupBy(*dates.columns).agg(F.max("pull_seq").alias("pull_seq"))


def compute_date_changes(
    existing: DataFrame, accepted: DataFrame, table: Table
) -> DataFrame:
    """Summarize the changes ``accepted`` responses make to each stock and date with existing or incoming records.

    ``pull_seq`` identifies the latest response covering the date, if any. ``n_before``, ``n_removed`` and ``n_added``
    are record counts.
    """
    key_cols = ["ts_code", table.date_column]
    incoming_counts = (
        _get_records_in_window(accepted, table)
        .groupBy(*key_cols, "response_seq")
        .agg(F.count("*").alias("n_brought"))
    )
    date_counts = (
        union_shards(
            [
                incoming_counts.withColumn("n_before", F.lit(0)),
                existing.select(*key_cols, F.lit(1).alias("n_before")),
            ]
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("n_before").alias("n_before"),
            F.max("response_seq").alias("seq"),
            F.max_by("n_brought", "response_seq").alias("n_last"),
        )
    )
    count_exprs = (
        "IF(pull_seq IS NULL, 0, n_before) AS n_removed",
        "IF(pull_seq = seq, n_last, 0) AS n_added",
    )
    return _attach_latest_pull_seq(date_counts, accepted, table).selectExpr(
        *key_cols, "pull_seq", "n_before", *count_exprs
    )


def get_added_records(
    accepted: DataFrame, latest_pulls: DataFrame, table: Table
) -> DataFrame:
    """Return incoming records whose response matches the ``pull_seq`` in ``latest_pulls`` for their stock and date."""
    latest_keys = latest_pulls.select(
        "ts_code", table.date_column, F.col("pull_seq").alias("response_seq")
    )
    records = _get_records_in_window(accepted, table)
    latest_records = records.join(latest_keys, latest_keys.columns, "left_semi")
    # Cast to the declared types so files from different loads have compatible schemas, regardless of source types.
    declared_types = {
        name: dtype for name, dtype in table.columns.items() if name in records.columns
    }
    return pivot_extras(
        cast_columns(latest_records, declared_types, keep_others=True),
        table,
        get_declared_extras(records, table),
    )


def tombstones(changes: DataFrame, table: Table) -> DataFrame:
    """Return a tombstone for each stock and date in :func:`compute_date_changes` whose stored records are replaced."""
    return changes.where("n_removed > 0").select(
        "ts_code", F.col(table.date_column).alias("range_date"), "pull_seq"
    )


def apply_tombstones(
    records: DataFrame, delete_markers: DataFrame, table: Table
) -> DataFrame:
    """Drop records superseded by any of the :func:`tombstones` in ``delete_markers``."""
    delete_keys = delete_markers.selectExpr(
        "ts_code AS pull_code", "range_date AS pull_date", "pull_seq"
    )
    is_superseded = F.expr(
        f"ts_code = pull_code AND {table.date_column} = pull_date AND response_seq < pull_seq"
    )
    return records.join(delete_keys, is_superseded, "left_anti")


def _get_records_in_window(accepted: DataFrame, table: Table) -> DataFrame:
    records = explode_response_records(accepted, "win_start", "win_end")
    return records.where(f"{table.date_column} BETWEEN win_start AND win_end").drop(
        "record_no", "win_start", "win_end"
    )


def extra_value(name: str) -> Column:
    """Return the string value of a record's first extra with exactly this name, or null."""
    return F.get(F.filter("extras", lambda extra: extra["name"] == name), 0)["value"]


def get_extra_names(records: DataFrame) -> DataFrame:
    """Return each distinct extra ``name`` that is not already a record field."""
    extra_names = (
        F.col("extras.name")
        if "extras" in records.columns
        else F.array().cast("array<string>")
    )
    fields = set(records.columns) - {"extras", "response_seq", "record_no"}
    return (
        records.select(F.explode(extra_names).alias("name"))
        .where(~_is_in_columns(F.col("name"), fields))
        .distinct()
    )


def get_declared_extras(records: DataFrame, table: Table) -> list[str]:
    """List the declared columns that arrive as extras. Undeclared extras are unbounded and stay in ``extras``."""
    if "extras" not in records.columns:
        return []
    declared_names = get_extra_names(records).where(
        _is_in_columns(F.col("name"), table.columns)
    )
    return sorted(row.name for row in declared_names.collect())


def get_populated_columns(records: DataFrame, extra_names: DataFrame) -> DataFrame:
    """Return each record's ``ts_code``, ``period`` and, as ``filled``, the names of its non-null fields and extras.

    Only an extra's first occurrence is checked, as a string. An extra that shares a field's name counts only if it is
    in ``extra_names``, meaning the field was pivoted from it.
    """
    fields = [
        name for name in records.columns if name not in ("extras", "response_seq")
    ]
    pivoted_fields = {
        row.name
        for row in extra_names.where(_is_in_columns(F.col("name"), fields)).collect()
    }
    not_null_flags = F.expr(
        f"array({', '.join(f'{quote_identifier(name)} IS NOT NULL' for name in fields)})"
    )

    def is_populated_extra(extra: Column, index: Column) -> Column:
        is_first = F.array_position("extras.name", extra["name"]) == index + 1
        return (
            is_first
            & extra["value"].isNotNull()
            & ~_is_in_columns(extra["name"], set(fields) - pivoted_fields)
        )

    field_flags = F.arrays_zip(
        F.lit(fields).alias("name"), not_null_flags.alias("is_filled")
    )
    populated = F.filter(field_flags, lambda field: field["is_filled"])["name"]
    if "extras" in records.columns:
        populated = F.array_union(
            populated,
            F.coalesce(F.filter("extras", is_populated_extra)["name"], F.array()),
        )
    period = F.coalesce("end_date", F.lit("")) if "end_date" in fields else F.lit("")
    return records.select("ts_code", period.alias("period"), populated.alias("filled"))


def compute_column_coverage(populated: DataFrame) -> DataFrame:
    """Count non-null values per ``feed``, period and column from the output of :func:`get_populated_columns`.

    ``n_stocks`` counts the distinct stocks contributing to ``n_filled``. A column added later has zeros in earlier periods.
    """
    column_counts = materialize(
        populated.select(
            "feed", "period", "ts_code", F.explode("filled").alias("column_name")
        )
        .groupBy("feed", "period", "column_name")
        .agg(
            F.count("*").alias("n_filled"),
            F.count_distinct("ts_code").alias("n_stocks"),
        )
    )
    # ts_code is never null, so its non-null count equals the record count.
    record_counts = column_counts.where("column_name = 'ts_code'").selectExpr(
        "feed", "period", "n_filled AS n_records"
    )
    grid = record_counts.join(
        column_counts.select("feed", "column_name").distinct(), "feed"
    )
    return grid.join(column_counts, ["feed", "period", "column_name"], "left").fillna(0)


def _is_in_columns(name: Column, columns: Iterable[str]) -> Column:
    """Check whether ``name`` is in ``columns`` using a single literal, since building hundreds of literals is slow."""
    return F.array_contains(
        F.array_remove(F.split(F.lit(" ".join(columns)), " "), ""), name
    )


def pivot_extras(records: DataFrame, table: Table, names: Sequence[str]) -> DataFrame:
    """Pivot the named extras into columns, using the declared type if there is one and string otherwise.

    Unparseable values in numeric columns become null; the raw string remains in ``extras``.
    """

    def cast_extra(name: str) -> Column:
        dtype = table.columns.get(name, "string")
        return (
            extra_value(name)
            if dtype == "string"
            else parse_strict_double(extra_value(name)).try_cast(dtype)
        )

    return records.withColumns({name: cast_extra(name) for name in names})


def invalid_numeric_extras(table: Table, names: Iterable[str]) -> Column:
    """Return all of a response's extras in ``names`` that are declared numeric but fail to parse."""
    numeric_cols = [
        name for name in names if table.columns.get(name, "string") != "string"
    ]

    def get_invalid_extras(record: Column) -> Column:
        def is_invalid(extra: Column, index: Column) -> Column:
            is_first = (
                F.array_position(record["extras"]["name"], extra["name"]) == index + 1
            )
            is_unparseable = (
                extra["value"].isNotNull()
                & parse_strict_double(extra["value"]).isNull()
            )
            return (
                _is_in_columns(extra["name"], numeric_cols) & is_unparseable & is_first
            )

        return F.filter(record["extras"], is_invalid)

    return F.flatten(F.array_compact(F.transform("records", get_invalid_extras)))


def mark_invalid_numeric_extras(
    validated: DataFrame, table: Table, strict_cols: Iterable[str] = ()
) -> DataFrame:
    """Add ``bad_numbers`` to each validated response, marking it 'unreadable' if any are in ``strict_cols``."""
    fields = validated.schema["records"].dataType.elementType.names
    invalid_extras = (
        invalid_numeric_extras(table, set(table.columns) - set(fields))
        if "extras" in fields
        else F.array()
    )
    marked = validated.withColumn(
        "bad_numbers", invalid_extras.cast("array<struct<name: string, value: string>>")
    )
    is_rejected = F.exists(
        "bad_numbers", lambda extra: _is_in_columns(extra["name"], strict_cols)
    )
    return marked.withColumn(
        "verdict", F.when(is_rejected, UNREADABLE).otherwise(F.col("verdict"))
    )


def _first_invalid_numeric_extra(table: Table, names: Sequence[str]) -> Column:
    return F.get(invalid_numeric_extras(table, names), 0)


def find_numeric_rejections(
    responses: DataFrame, table: Table, names: Sequence[str]
) -> DataFrame:
    """Return the responses rejected by :func:`parse_records_strict`, with the first invalid ``column`` and ``text``."""
    checked = responses.select(
        "seq", "ts_code", _first_invalid_numeric_extra(table, names).alias("extra")
    )
    return checked.where("extra IS NOT NULL").selectExpr(
        "seq", "ts_code", "extra.name AS `column`", "extra.value AS text"
    )


def parse_records_strict(
    responses: DataFrame, table: Table, names: Sequence[str]
) -> DataFrame:
    """Explode records and pivot the named extras, rejecting the entire response if a numeric extra fails to parse."""
    valid_responses = responses.where(
        _first_invalid_numeric_extra(table, names).isNull()
    )
    return pivot_extras(explode_response_records(valid_responses), table, names)


def attach_latest_statements(valuation: DataFrame, income: DataFrame) -> DataFrame:
    """As-of join each stock-day to the latest main income statement announced before that day.

    Statements are ordered by report period first, so a late restatement of an old period never replaces a newer one.
    Announcements and trading days are unioned into one timeline per stock, with at most two rows per date,
    and the latest statement is forward-filled using a running maximum.
    """
    precedence = ("end_date", "ann_date", "update_flag", "n_income", "revenue")
    announcements = (
        income.where(
            "report_type = '1' AND end_date IS NOT NULL AND ann_date IS NOT NULL"
        )
        .groupBy("ts_code", F.col("ann_date").alias("trade_date"))
        .agg(F.max(F.struct(*precedence)).alias("statement"))
    )
    is_announcement = F.col("statement").isNotNull()
    running_window = (
        Window.partitionBy("ts_code")
        .orderBy("trade_date", is_announcement)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_shards([keep_first_arrivals(valuation, "total_mv"), announcements])
        .withColumn("known", F.max("statement").over(running_window))
        .where(~is_announcement)
        .select(
            *CODE_AND_DATE,
            "total_mv",
            "known.end_date",
            "known.ann_date",
            "known.revenue",
            "known.n_income",
        )
    )


def compute_ttm_metrics(income: DataFrame, balance_sheets: DataFrame) -> DataFrame:
    """Compute single-quarter and trailing-twelve-month revenue and profit, plus return on equity, per stock and period.

    Statements are year to date, and the latest restatement of each is used. A metric is null if any period it
    depends on is missing. Return on equity is also null unless equity is positive.
    """

    def lag_quarters(metric: str, quarters: int) -> Column:
        lag_window = (
            Window.partitionBy("ts_code")
            .orderBy("serial")
            .rangeBetween(-quarters, -quarters)
        )
        return F.max(metric).over(lag_window)

    def to_single_quarter(metric: str) -> Column:
        return F.when(quarter == 1, F.col(metric)).otherwise(
            F.col(metric) - lag_quarters(metric, 1)
        )

    def to_ttm(metric: str) -> Column:
        prior_year_total = F.coalesce(
            *(F.when(quarter == n, lag_quarters(metric, n)) for n in (1, 2, 3))
        )
        return F.when(quarter == 4, F.col(metric)).otherwise(
            F.col(metric) + prior_year_total - lag_quarters(metric, 4)
        )

    key_cols = ["ts_code", "end_date"]
    metrics = ("revenue", "n_income")
    quarter = F.expr("int(substring(end_date, 5, 2)) DIV 3")
    latest_balances = _get_latest_restatements(
        balance_sheets, "total_assets", "total_liab"
    )
    return (
        _get_latest_restatements(income, "n_income", "revenue")
        .withColumn("serial", F.expr("int(left(end_date, 4)) * 4") + quarter)
        .select(
            *key_cols,
            "ann_date",
            *(to_single_quarter(metric).alias(f"q_{metric}") for metric in metrics),
            *(to_ttm(metric).alias(f"ttm_{metric}") for metric in metrics),
        )
        .join(
            latest_balances.selectExpr(
                *key_cols, "total_assets - total_liab AS equity"
            ),
            key_cols,
            "left",
        )
        .withColumn("roe_ttm", F.expr("IF(equity > 0, ttm_n_income / equity, NULL)"))
        .drop("equity")
    )


def _get_latest_restatements(records: DataFrame, *metrics: str) -> DataFrame:
    quarterly = records.where("report_type = '1'").where(
        F.col("end_date").rlike(r"^[0-9]{4}(0331|0630|0930|1231)\z")
    )
    latest = F.max(F.struct("ann_date", "update_flag", *metrics)).alias("final")
    return (
        quarterly.groupBy("ts_code", "end_date")
        .agg(latest)
        .select("ts_code", "end_date", "final.*")
    )
