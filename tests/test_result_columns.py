"""Consumers rely on the names, order and types of each job's columns, which ``result_columns.txt`` records."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import all_jobs

EXPECTED_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.mark.parametrize("job", all_jobs(), ids=lambda job: job.__name__)
def test_job_output_matches_expected_schema(job, job_results):
    schema = from_arrow_schema(job_results[job].result().schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_COLUMNS[job.__name__]
    )
