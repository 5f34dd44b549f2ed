"""Writing results: text lines, and tables published atomically by version."""

from epicount.sinks.tables import (
    latest_version,
    publish_version,
    read_increments,
    read_latest,
    read_latest_versioned,
    read_versions,
)

__all__ = [
    "latest_version",
    "publish_version",
    "read_increments",
    "read_latest",
    "read_latest_versioned",
    "read_versions",
]
