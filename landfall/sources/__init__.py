"""Reading raw inputs and writing datasets."""

from landfall.sources.datasets import read_dataset, replace_dataset
from landfall.sources.raw import RawInputs, read_csv_text, read_raw_table, read_text_lines
from landfall.sources.scratch import scratch_path

__all__ = [
    "RawInputs",
    "read_csv_text",
    "read_dataset",
    "read_raw_table",
    "read_text_lines",
    "replace_dataset",
    "scratch_path",
]
