"""Tests for reading an extract from an export directory."""

from threading import Barrier

from loanloom.sources import exports


def test_both_feed_schemas_are_checked_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=30)
    original_read = exports.read_as_delivered

    def read_with_barrier(session, path):
        if not path.startswith(str(tmp_path)):
            return original_read(session, path)
        barrier.wait()
        return path.rpartition("/")[2]

    monkeypatch.setattr(exports, "read_as_delivered", read_with_barrier)
    extract = exports.Exports(spark, tmp_path).extract_as_delivered(2)
    assert extract == {
        "sqlserver": "sqlsrv_loans_2.parquet",
        "api": "api_loans_2.parquet",
    }
