"""Readers and writers of the tables the pipeline consumes and produces."""

from peerrank.sources.tables import (
    OfferTables,
    check_required,
    load_tables,
    read_table,
    scan_csv,
    scan_parquet,
)
