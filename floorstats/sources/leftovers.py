"""Garbage collection of obsolete files written by the current run."""

import time
from collections import deque
from collections.abc import Iterable
from datetime import timedelta

from floorstats.sources.folder import Folder

# How long a table's superseded files are retained for in-flight readers.
GRACE_PERIOD = timedelta(hours=1)


class GarbageCollector:
    """Deletes paths registered with this instance once they are retired and the grace period ends.

    Paths are tracked in memory only, so files owned by the caller or written by an earlier run
    are never deleted.
    """

    def __init__(self, folder: Folder, grace: timedelta):
        self._folder = folder
        self._grace = grace.total_seconds()
        self._in_use: set[str] = set()
        self._own_parents: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def made(self, names: Iterable[str], parent: str | None = None) -> None:
        """Register new files or directories, and their ``parent`` if created only for them."""
        self._in_use.update(names)
        if parent is not None:
            self._own_parents.add(parent)

    def retire(self, names: Iterable[str]) -> None:
        """Start the grace period for registered paths in ``names``, and delete all expired paths."""
        now = time.monotonic()
        for name in self._in_use.intersection(names):
            self._in_use.remove(name)
            self._retired.append((now + self._grace, name))
        while self._retired and self._retired[0][0] <= now:
            _, name = self._retired.popleft()
            self._folder.remove(name)
            parent = name.rpartition("/")[0]
            if parent in self._own_parents and not self._folder.names_in(parent):
                self._own_parents.remove(parent)
                self._folder.remove(parent)
