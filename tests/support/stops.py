"""Fault injection helpers that crash a job just before a table commit."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from floorstats.sources.folder import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject and expect a crash between writing a table's new files and publishing them."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise SimulatedCrash(f"stopped before {table}")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash):
        with pytest.raises(Exception, match=f"stopped before {table}"):
            yield


def run_with_crashes(job: Callable[[], object], *tables: str) -> object:
    """Crash the job before each given table's commit in turn, then run it to completion."""
    for table in tables:
        with stopping_before(table):
            job()
    return job()
