"""Tests for tasks that fail after emitting all rows and are retried with a different row order.

All texts and pages in this file are synthetic.
"""

from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from demarca.llm.exact_dedup import exact_duplicates
from demarca.llm.queries import plan_training_mix, training_pieces
from demarca.llm.warc import read_archive, write_archive
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_tuples

ROWS = [
    (n, generate_text(n % 70, 20 + 9 * (n % 70)), None, "abc"[n % 3])
    for n in range(100)
]


def fail_first_attempt(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Make each task's first attempt write a marker file and fail after its last row.

    Retries emit the same rows in reverse order.
    """

    def inject_failure(batches):
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            yield from batches
            (marker_dir / f"{task.taskAttemptId()}.lost").touch()
            raise OSError("This task is lost on purpose.")
        for batch in reversed(list(batches)):
            yield batch.take(np.arange(len(batch))[::-1])

    return df.mapInArrow(inject_failure, df.schema)


def mix_account(docs: DataFrame) -> DataFrame:
    return plan_training_mix(docs).account()


@pytest.mark.parametrize("operator", [training_pieces, exact_duplicates, mix_account])
def test_task_retry_produces_same_result(make_docs, tmp_path, operator):
    docs = make_docs(ROWS, partitions=2)
    assert collect_sorted_tuples(
        operator(fail_first_attempt(docs, tmp_path))
    ) == collect_sorted_tuples(operator(docs))
    assert any(tmp_path.glob("*.lost"))


def test_archive_has_each_record_exactly_once_after_retry(make_docs, tmp_path, out_dir):
    pages = make_docs(ROWS, 2).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    index = write_archive(
        fail_first_attempt(pages, tmp_path), out_dir, frame_bytes=5000
    )
    actual_df = read_archive(index, out_dir).selectExpr(
        "page_id", "string(payload) AS html"
    )
    assert collect_sorted_tuples(actual_df) == [
        (n, text if n >= 30 else None) for n, text, *_ in ROWS
    ]
    assert any(tmp_path.glob("*.lost"))
