"""Tests that results are unchanged when tasks fail just before completion and are retried."""

import pytest
from pyspark import TaskContext

from loanloom.llm.repeats import remove_repeats
from loanloom.llm.simhash import near_duplicate_groups
from loanloom.llm.token_files import read_token_files, write_token_files
from loanloom.llm.token_shard import ShardWriter
from tests.llm.corpora import row_multiset, documents, generate_text

ROWS = [
    (i, f"{generate_text(i % 25, 80)} {generate_text(i % 2 * i, 60, 'de')}")
    for i in range(60)
]


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeats])
def test_retried_read_does_not_cause_false_duplicates(spark, operator):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    docs = documents(spark, ROWS)
    assert row_multiset(
        operator(docs.mapInArrow(fail_at_end_of_first_attempt, docs.schema))
    ) == row_multiset(operator(docs))


def test_retried_shard_write_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    def finish_then_fail_first_attempt(writer, *args, finish=ShardWriter.finish):
        finish(writer, *args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    baseline_dir = tmp_path / "calm"
    retried_dir = tmp_path / "retried"
    write_token_files(documents(spark, ROWS), str(baseline_dir), 2)
    monkeypatch.setattr(ShardWriter, "finish", finish_then_fail_first_attempt)
    write_token_files(documents(spark, ROWS), str(retried_dir), 2)
    assert len(list(retried_dir.glob("*.s8b"))) == 2 * len(
        list(baseline_dir.glob("*.s8b"))
    )
    assert row_multiset(
        read_token_files(spark, str(retried_dir), True)
    ) == row_multiset(read_token_files(spark, str(baseline_dir), True))
