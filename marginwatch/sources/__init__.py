"""Sources and sinks: distributed readers for the three input tables and
durable writers for the outputs."""

from marginwatch.sources.items import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    dataset_path,
    load_items,
    missing_columns,
    normalize_columns,
    normalize_label,
    read_access_log,
    read_corrections,
    read_order_items,
    read_table,
    require_columns,
)
from marginwatch.sources.sinks import publish_view, save_table

__all__ = [
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "dataset_path",
    "load_items",
    "missing_columns",
    "normalize_columns",
    "normalize_label",
    "read_access_log",
    "read_corrections",
    "read_order_items",
    "read_table",
    "require_columns",
    "publish_view",
    "save_table",
]
