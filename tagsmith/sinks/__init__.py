"""Writers: table snapshots, text tables, bulk-index files, sorted cell files, connectors.

Every writer targets a new path (jobs use a fresh folder under the
session's work root) and fails rather than replace an existing one; tables
that each run replaces are kept as versions, the newest being current.
Nothing is ever deleted, and a merge never writes over its own input.
"""

from tagsmith.sinks.files import (
    append_to_text_table,
    deliver,
    publish_view,
    read_bulk_records,
    read_latest,
    write_bulk_records,
    write_region_files,
    write_snapshot,
    write_sorted_cell_files,
    write_to_store,
    write_version,
)

__all__ = [
    "append_to_text_table",
    "deliver",
    "publish_view",
    "read_bulk_records",
    "read_latest",
    "write_bulk_records",
    "write_region_files",
    "write_snapshot",
    "write_sorted_cell_files",
    "write_to_store",
    "write_version",
]
