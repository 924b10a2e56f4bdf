"""Raw extract readers with declared schemas."""

from dialsense.sources.tables import (
    ATTEMPT_COLUMNS,
    SCHEMAS,
    MissingColumnError,
    Sources,
    load_sources,
    read_table,
    require_columns,
)

__all__ = [
    "ATTEMPT_COLUMNS",
    "SCHEMAS",
    "MissingColumnError",
    "Sources",
    "load_sources",
    "read_table",
    "require_columns",
]
