"""Fault injection helpers that fail a job after a table's data is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from cartcast.sources.files import Files
from cartcast.sources.store import COMMIT_MARKER, REWRITE_PREFIX


class Stopped(Exception):
    pass


@contextmanager
def stop_after_writing(table: str, marked: bool = False) -> Iterator[None]:
    """Raise ``Stopped`` just before a table's commit marker is written, or just after if ``marked``.

    ``table`` is matched against the end of the table's path.
    """
    original_write_note = Files.write_note

    def failing_write_note(files: Files, path: str, note: dict) -> None:
        should_fail = (
            path.endswith(f"/{table}/{COMMIT_MARKER}") and note["stamp"] is not None
        )
        if marked or not should_fail:
            original_write_note(files, path, note)
        if should_fail:
            raise Stopped(path)

    with patch.object(Files, "write_note", failing_write_note):
        yield


@contextmanager
def stop_in_rewriting(table: str) -> Iterator[None]:
    """Raise ``Stopped`` after a partition of ``table`` is overwritten, just before the rewrite is committed."""
    original_write_note = Files.write_note

    def failing_write_note(files: Files, path: str, note: dict) -> None:
        if f"/{table}/{REWRITE_PREFIX}" in path and note["stamp"] is not None:
            raise Stopped(path)
        original_write_note(files, path, note)

    with patch.object(Files, "write_note", failing_write_note):
        yield
