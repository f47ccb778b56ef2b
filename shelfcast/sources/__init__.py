"""Sources and sinks: input tables by declared schema, versioned stage outputs."""

from shelfcast.sources.outputs import (
    latest_run_with,
    new_run_id,
    output_complete,
    read_output,
    write_output,
)
from shelfcast.sources.tables import (
    input_check,
    load_sales,
    path_exists,
    read_table,
    require_inputs,
)

__all__ = [
    "input_check", "latest_run_with", "load_sales", "new_run_id", "output_complete",
    "path_exists", "read_output", "read_table", "require_inputs", "write_output",
]
