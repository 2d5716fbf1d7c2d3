"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system.

Superseded and incomplete outputs are kept until a retention policy removes them. A run can delete only those it
wrote itself.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _sanitise_path(path: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.]", "-", path)


class Folder:
    """A folder on shared storage. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._signature = f"_writer-{uuid.uuid4().hex}"

    def path(self, rel_path: str) -> str:
        """Return the full path of a file or folder."""
        return f"{self.root}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._file_system.exists(self._entry(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(rel_path))
        )

    def mark(self, rel_path: str) -> None:
        """Create an empty marker file. Creation is atomic, so the marker can record that a step completed."""
        self._file_system.create(self._entry(rel_path), False).close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a small text file."""
        with closing(self._file_system.create(self._entry(rel_path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, rel_path: str) -> str:
        """Read a small text file."""
        with closing(self._file_system.open(self._entry(rel_path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        destination = self._entry(target)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._entry(source), destination):
            raise OSError(f"cannot move {self.path(source)} to {self.path(target)}")

    @contextmanager
    def staged(self, target: str) -> Iterator[str]:
        """Yield a hidden staging path that is renamed to ``target`` if the block succeeds.

        Any existing ``target`` is archived under ``_superseded``. The swap takes two renames, so the completed
        folder is first moved under ``_ready``. If the swap is interrupted, ``current`` resolves to that folder and
        the next writer completes the swap.
        """
        self.finish_swap(target)
        staging_path = f"_staging/{_sanitise_path(target)}-{uuid.uuid4().hex}"
        try:
            yield self.path(staging_path)
        finally:
            self.mark(f"{staging_path}/{self._signature}")
        self.move(staging_path, f"_ready/{_sanitise_path(target)}")
        self.finish_swap(target)

    def current(self, target: str) -> str:
        """Return the full path of the data that ``staged`` published as ``target``."""
        ready_path = f"_ready/{_sanitise_path(target)}"
        return self.path(
            ready_path
            if not self.exists(target) and self.exists(ready_path)
            else target
        )

    def finish_swap(self, target: str) -> None:
        """Complete any pending swap by moving the folder under ``_ready`` to ``target``."""
        if self.exists(ready_path := f"_ready/{_sanitise_path(target)}"):
            if self.exists(target):
                self.move(
                    target, f"_superseded/{_sanitise_path(target)}-{uuid.uuid4().hex}"
                )
            self.move(ready_path, target)

    def holds(self, target: str) -> bool:
        """Return whether ``current`` resolves to an existing path."""
        return self.exists(target) or self.exists(f"_ready/{_sanitise_path(target)}")

    def waiting(self) -> list[str]:
        """List the sanitised names of targets whose swap was interrupted."""
        return self.names("_ready")

    def replaced(self, target: str) -> list[str]:
        """List the folders containing superseded versions of ``target``."""
        return self._set_aside("_superseded", target)

    def drafts(self, target: str) -> list[str]:
        """List the staging folders left by incomplete writes to ``target``."""
        return self._set_aside("_staging", target)

    def remove_own_leftovers(self, target: str) -> None:
        """Delete only the superseded and staging folders for ``target`` that this instance wrote."""
        for stale_path in (*self.replaced(target), *self.drafts(target)):
            if self.exists(f"{stale_path}/{self._signature}"):
                self._file_system.delete(self._entry(stale_path), True)

    def _set_aside(self, parent: str, target: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in self.names(parent)
            if name.rpartition("-")[0] == _sanitise_path(target)
        ]

    def _entry(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
