"""Table sources and sinks."""

from tapehouse.sources.base import Frames, TableSource
from tapehouse.sources.deliveries import AsLoaded, Deliveries
from tapehouse.sources.warehouse import Warehouse

__all__ = ["AsLoaded", "Deliveries", "Frames", "TableSource", "Warehouse"]
