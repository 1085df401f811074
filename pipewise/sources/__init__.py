"""Readers, conformers and writers of the inventory tables."""

from pipewise.sources.tables import (
    Inputs,
    conform_segments,
    conform_subscribers,
    ingest_failure_log,
    network_catalog,
    read_table,
)
