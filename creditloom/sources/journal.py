"""A durable log of completed steps, used to resume interrupted jobs."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from creditloom.sources.files import Folder

_VALID_NAME_PATTERN = re.compile(r"[\w-]*", re.ASCII)


class Journal:
    """An ordered log of completed steps, stored as one empty marker file per step.

    A marker either exists or does not, so recording a step is atomic. Record a step only after
    its output is complete. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def _entries(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".done")]

    def steps(self) -> dict[str, str]:
        """Return a mapping of completed steps to their notes, oldest first."""
        return dict(name.split(".")[1:3] for name in self._entries())

    def record(self, step: str, note: str = "") -> None:
        """Mark a step as complete. `step` and `note` allow only letters, digits, `_` and `-`."""
        if not step or not _VALID_NAME_PATTERN.fullmatch(step + note):
            raise ValueError(
                f"{step!r} and {note!r} may hold only letters, digits, _ and -"
            )
        self._folder.write_text(f"{len(self._entries()):09d}.{step}.{note}.done")
