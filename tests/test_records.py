"""Byte-level tests for record files. All corruption and failures are simulated."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark import TaskContext

from clickmill.sources import files, records
from clickmill.sources.files import FILE_COLUMN, write_files
from clickmill.spec import RecordField
from tests.brute_force import encode_example, frame_record

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
VALUES = {
    "int64": (st.integers(-(2**63), 2**63 - 1), pa.int64()),
    "float": (st.floats(width=32, allow_nan=False), pa.float32()),
    "bytes": (st.binary(max_size=200), pa.binary()),
}
FEATURES = st.one_of(
    st.tuples(st.just(kind), st.lists(v)) for kind, (v, _) in VALUES.items()
)
EXAMPLES = st.dictionaries(st.text(max_size=5), FEATURES, max_size=4)
ID_FIELDS = [RecordField("id", "int64")]


def test_task_retry_writes_each_row_exactly_once(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)

    def fail_on_first_attempt(batch):
        if (
            TaskContext.get().attemptNumber() == 0
            and "25\n" in batch["line"].to_pylist()
        ):
            raise OSError("made-up loss of an executor")
        return batch["line"]

    df = spark.range(0, 40, 1, 1).selectExpr(
        f"string(id div 15) {FILE_COLUMN}", r"id || '\n' line"
    )
    assert write_files(df, str(tmp_path), fail_on_first_attempt) == 40
    lines = spark.read.text(str(tmp_path)).collect()
    assert sorted(int(line) for (line,) in lines) == list(range(40))


def make_file_chunk_batches(contents):
    rows = [
        {"path": str(i), "before": 0, "status": "ok", "content": content}
        for i, content in enumerate(contents)
    ]
    return [pa.RecordBatch.from_pylist(rows)]
