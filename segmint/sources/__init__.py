"""Sources and sinks: the purchase feed, the shared tables and CSV exports."""

from segmint.sources.csv import read_csv, write_csv
from segmint.sources.paths import materialize, output_path, output_root
from segmint.sources.tables import (
    PURCHASE_FEED_MAPPING,
    PURCHASE_FEED_SCHEMA,
    REQUIRED_FIELDS,
    MissingColumnsError,
    check_required_columns,
    read_purchase_csv,
    read_table,
    scan_transactions,
    table_path,
)

__all__ = [
    "PURCHASE_FEED_MAPPING",
    "PURCHASE_FEED_SCHEMA",
    "REQUIRED_FIELDS",
    "MissingColumnsError",
    "check_required_columns",
    "materialize",
    "output_path",
    "output_root",
    "read_csv",
    "read_purchase_csv",
    "read_table",
    "scan_transactions",
    "table_path",
    "write_csv",
]
