"""Readers for the raw tables and writers for curated and report tables."""

from sessionflow.sources.events import (
    PROPENSITY_SCORES_SCHEMA,
    WEB_EVENTS_SCHEMA,
    read_table,
    scan_events,
    scan_scores,
)
from sessionflow.sources.store import (
    TableStore,
    current_exports,
    export_table,
    export_tables,
    import_events,
    import_scores,
    normalize_types,
    preview,
)

__all__ = [
    "PROPENSITY_SCORES_SCHEMA",
    "WEB_EVENTS_SCHEMA",
    "TableStore",
    "current_exports",
    "export_table",
    "export_tables",
    "import_events",
    "import_scores",
    "normalize_types",
    "preview",
    "read_table",
    "scan_events",
    "scan_scores",
]
