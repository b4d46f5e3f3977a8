"""Sources and sinks: topic logs, snapshots, archives and JSON lines."""

from streetlens.sources.logs import read_kafka, read_log, read_log_table, stream_kafka, stream_log
from streetlens.sources.snapshots import (
    append_json_lines,
    read_snapshot,
    write_partitioned,
    write_snapshot,
)

__all__ = [
    "append_json_lines",
    "read_kafka",
    "read_log",
    "read_log_table",
    "read_snapshot",
    "stream_kafka",
    "stream_log",
    "write_partitioned",
    "write_snapshot",
]
