"""Reading and writing tables, layer snapshots and the file stage."""

from tidemark.sources.tables import (
    materialize_table,
    read_snapshot,
    read_table,
    snapshot,
    update_table,
    write_snapshot,
)
from tidemark.sources.stage import (
    json_envelope_scan,
    new_file_stream,
    read_stage_files,
    stage_file_listing,
    stage_batch_write,
)

__all__ = [
    "json_envelope_scan",
    "new_file_stream",
    "materialize_table",
    "read_snapshot",
    "read_stage_files",
    "read_table",
    "snapshot",
    "stage_file_listing",
    "update_table",
    "write_snapshot",
    "stage_batch_write",
]
