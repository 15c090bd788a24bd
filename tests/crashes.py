"""Fault injection for failing a job at a specific step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from darkhours.sources.files import Files


@contextmanager
def crash_after_storing(monkeypatch, table: str) -> Iterator[None]:
    """Inject and expect a failure after ``table`` is updated but before Spark commits the batch."""
    original_write = Files.write

    def write_then_fail(fs, path, content):
        original_write(fs, path, content)
        if f"/{table}/" in path:
            raise OSError("a made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Files, "write", write_then_fail)
        yield
