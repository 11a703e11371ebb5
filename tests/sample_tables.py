"""Where the sample tables lie, and a DuckDB connection over them."""

import os
from pathlib import Path

import duckdb

from myolake.sources.tables import TABLE_SCHEMAS


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
