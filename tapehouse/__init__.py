"""A Spark warehouse for Chinese market data: ingestion, queries, adjusted prices, universes, news, quality checks."""

from tapehouse.api import MarketData, connect
from tapehouse.errors import MissingColumns, TableNotLoaded
from tapehouse.functions.dates import DateRange
from tapehouse.jobs.news import sync_news
from tapehouse.jobs.quality import run_quality
from tapehouse.jobs.sync import sync
from tapehouse.jobs.universes import build_universes
from tapehouse.session import build_session
from tapehouse.sources import AsLoaded, Deliveries, Frames, Warehouse

__all__ = [
    "AsLoaded",
    "DateRange",
    "Deliveries",
    "Frames",
    "MarketData",
    "MissingColumns",
    "TableNotLoaded",
    "Warehouse",
    "build_session",
    "build_universes",
    "connect",
    "run_quality",
    "sync",
    "sync_news",
]
