"""Fault injection helpers for testing how jobs recover when rerun."""

from contextlib import contextmanager
from unittest.mock import patch

from shelflift.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_before_commit(table: str, version: int | None = None):
    """Raise ``SimulatedCrash`` after a table's new files are written but before the commit."""
    original_create_text = Folder.create_text
    commit_prefix = (
        f"{table}/_commits/{version:010}" if version else f"{table}/_commits/"
    )

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if name.startswith(commit_prefix):
            raise SimulatedCrash(name)
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", fail_on_commit):
        yield
