"""Make a deliberately corrupted copy of sample deliveries, for tests only."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DATASETS = """trade_cal instruments daily_bars adj_factors daily_basic stk_limit stock_notices index_weight
    industry_members minute_bars fin_responses news_raw""".split()

# Ingestion metadata and dataset keys (where defined) are always valid in a delivery, so they are never corrupted.
PROTECTED_COLUMNS = """seq feed fetched_at trade_date cal_date notice_date req_date win_start win_end api src run_id
    fetch_id error records l1_code""".split()
PROTECTED_KEYS = {
    "trade_cal": "exchange",
    "instruments": "ts_code",
    "index_weight": "index_code",
    "fin_responses": "ts_code",
}


def _get_edge_case_values(field: pa.Field) -> list:
    if pa.types.is_floating(field.type):
        return [None, math.nan, 0.0, -1.0]
    if field.name == "pub_time":
        return [
            None,
            "",
            "2024-12-1",
            "2024-13-40 25:00:00",
            "2024-12-10T10:00:00",
            "2025-01-05 10:00:60",
        ]
    return [None, "", " ", "20191340"] if pa.types.is_string(field.type) else [None]


def scramble(source_dir: Path, target_dir: Path, fraction: float = 0.02) -> Path:
    """Copy the deliveries, shuffling rows and replacing a ``fraction`` of cells with edge-case or resampled values."""
    rng = random.Random(11)
    for dataset in DATASETS:
        table = pq.read_table(source_dir / f"{dataset}.parquet")
        rows = table.to_pylist()
        for field in table.schema:
            if field.name not in (*PROTECTED_COLUMNS, PROTECTED_KEYS.get(dataset)):
                non_null_rows = [row for row in rows if row[field.name] is not None]
                for row in rng.sample(
                    non_null_rows, math.ceil(len(non_null_rows) * fraction)
                ):
                    row[field.name] = rng.choice(
                        [
                            *_get_edge_case_values(field),
                            rng.choice(non_null_rows)[field.name],
                        ]
                    )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{dataset}.parquet"
        )
    return target_dir
