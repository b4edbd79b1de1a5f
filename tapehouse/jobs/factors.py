"""Validate the published adjustment factors of all stocks against factors derived from their prices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tapehouse.functions.dates import ALL_DATES, DateRange
from tapehouse.operators import adjust
from tapehouse.session import materialize
from tapehouse.sources import TableSource
from tapehouse.sources.reports import write_report

logger = logging.getLogger(__name__)


def validate_factors(
    source: TableSource,
    reports_folder: str,
    dates: DateRange = ALL_DATES,
    threshold: float = adjust.FACTOR_TOLERANCE_PCT,
) -> DataFrame:
    """Return a per-stock summary, and report both factors on days when they differ by over ``threshold`` percent."""
    derived_factors = adjust.derive_factors(source.read("daily_kline", dates))
    differences = materialize(
        adjust.reconcile_factors(derived_factors, source.read("adj_factor", dates))
    )
    folder = write_report(
        reports_folder,
        {"factor_mismatches": adjust.find_factor_mismatches(differences, threshold)},
    )
    logger.info("days with mismatched factors are listed in %s", folder)
    return adjust.summarize_reconciliation(differences, threshold)
