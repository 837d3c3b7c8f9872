from __future__ import annotations

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_tables(data_dir):
    """Yield a DuckDB connection with a view for each table of the sample corpus."""
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "pages",
            "benchmark",
            "labels",
            "conversations",
            "embeddings",
        ):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection
