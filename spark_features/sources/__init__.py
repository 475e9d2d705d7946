"""Where tables come from and go to: Parquet folders, shared work folders, synthetic rows."""

from spark_features.sources.parquet import (
    UnsafeOutputPathError,
    check_output_path,
    data_files,
    read_table,
    union_all,
    write_table,
)
from spark_features.sources.synthetic import row_ids, split_summary, transactions
from spark_features.sources.workdir import fresh_folder, shared_root

__all__ = [
    "UnsafeOutputPathError",
    "check_output_path",
    "data_files",
    "fresh_folder",
    "read_table",
    "row_ids",
    "shared_root",
    "split_summary",
    "transactions",
    "union_all",
    "write_table",
]
