"""Writers: bronze partitions, silver and gold catalog tables, and run logs."""

from zoneflow.sinks.runlog import RunLog
from zoneflow.sinks.tables import (
    SchemaConflictError,
    ensure_database,
    full_load,
    incremental_load,
    publish_table,
    register_existing,
)

__all__ = [
    "RunLog",
    "SchemaConflictError",
    "ensure_database",
    "full_load",
    "incremental_load",
    "publish_table",
    "register_existing",
]
