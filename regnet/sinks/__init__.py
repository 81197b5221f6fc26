"""Writers of step outputs and the skip-if-present materialisation of steps."""

from regnet.sinks.writers import (
    all_outputs_exist,
    dense_rows,
    default_run_dir,
    materialize,
    run_step,
    write_json_record,
    write_lines,
    write_tsv,
    write_wide_text,
)

__all__ = [
    "all_outputs_exist",
    "dense_rows",
    "default_run_dir",
    "materialize",
    "run_step",
    "write_json_record",
    "write_lines",
    "write_tsv",
    "write_wide_text",
]
