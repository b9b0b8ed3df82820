"""Reading landed raw tables and writing published tables."""

from touchline.sources.raw import (
    RAW_TABLES,
    load_raw_tables,
    raw_row_counts,
    read_csv_source,
    read_source,
)
from touchline.sources.sinks import (
    ContractError,
    contract_problems,
    enforce_contract,
    guard_schema_change,
    publish_view,
    read_table,
    scratch_dir,
    upsert_by_key,
    write_clustered,
    write_table,
)

__all__ = [
    "RAW_TABLES",
    "ContractError",
    "contract_problems",
    "enforce_contract",
    "guard_schema_change",
    "load_raw_tables",
    "publish_view",
    "raw_row_counts",
    "read_csv_source",
    "read_source",
    "read_table",
    "scratch_dir",
    "upsert_by_key",
    "write_clustered",
    "write_table",
]
