"""Helpers for small metadata files on any file system in the cluster's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

TABLE_FILE = "_table.json"


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.path).getFileSystem(self._settings)

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tools that do not know the default file system."""
        return self._system.makeQualified(self._at("")).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether `name` exists in this directory."""
        return self._system.exists(self._at(name))

    def _entries(self, subdir: str) -> Iterator[str]:
        if self.has(subdir):
            for status in self._system.listStatus(self._at(subdir)):
                yield status.getPath().getName()

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or `subdir`; empty if it does not exist."""
        return sorted(self._entries(subdir))

    def first_name(self, subdir: str, suffix: str) -> str | None:
        """Return the name of any entry in `subdir` that ends with `suffix`, or None."""
        return next(
            (name for name in self._entries(subdir) if name.endswith(suffix)), None
        )

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.has(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def move_over(self, name: str, new_name: str) -> None:
        """Rename a file, overwriting the destination if it exists."""
        if not self.has(new_name):
            self.move(name, new_name)
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._at(name), self._at(new_name), options)

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        name = f"{prefix}{uuid.uuid4().hex[:16]}"
        self.make(name)
        yield name
        self._system.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "", overwrite: bool = False) -> None:
        """Write a small text file."""
        stream = self._system.create(self._at(name), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def claim_for_table(self, schema: StructType, **layout) -> None:
        """Record a table's schema and layout so that it can be read even when empty.

        Raises FileExistsError if the directory contains anything other than a table with this
        layout, so that a mistyped output path cannot overwrite unrelated files.
        """
        metadata = {"schema": schema.jsonValue(), "layout": layout}
        existing = self._description() if self.has(TABLE_FILE) else None
        has_conflict = (
            existing["layout"] != layout
            if existing
            else set(self.names()) - {TABLE_FILE}
        )
        if has_conflict:
            raise FileExistsError(
                f"{self.path} holds something other than this kind of table"
            )
        if existing != metadata:
            self.write_text(TABLE_FILE, json.dumps(metadata), overwrite=True)

    def _description(self) -> dict:
        """Read the table metadata. Returns an empty dict if an interrupted write left it blank."""
        if not self.has(TABLE_FILE):
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return json.loads(self.read_text(TABLE_FILE) or "{}")

    def table_schema(self) -> StructType:
        """Return the schema recorded by `claim_for_table`."""
        return StructType.fromJson(self._description()["schema"])

    def table_layout(self) -> dict:
        """Return the layout recorded by `claim_for_table`."""
        return self._description()["layout"]
