"""Directory and small-file operations that the DataFrame API lacks, for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop filesystem for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match `pattern`, relative to `folder`."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write `text` to a new file. Fails if the path already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, raising FileExistsError if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            # HDFS does not report why a rename failed, so check whether a concurrent writer created the target.
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"could not rename {source} to {target}")
            )

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under `parent` and delete it on exit."""
        folder = f"{parent}/spendmart-work-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
