"""Metadata file and directory operations on any Hadoop-compatible file system. Nothing is ever overwritten."""

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed to the same path."""


class HadoopFileStore:
    """Accesses paths under a root directory through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path_class(str(root))
        self._system = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(root_path).toString()
        self._own_folders: set[str] = set()

    def locate(self, path: str) -> str:
        """Return the fully qualified form of a relative ``path``, for Spark readers and writers."""
        return f"{self.root}/{path}"

    def _path(self, path: str):
        return self._path_class(self.locate(path))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def new_folder_name(self, parent: str) -> str:
        """Generate a random name for a new directory in ``parent`` and record it as owned by this instance."""
        name = uuid.uuid4().hex
        self._own_folders.add(f"{parent}/{name}")
        return name

    def erase_if_own(self, folder: str) -> None:
        """Delete a directory only if it or its parent was named by this instance's ``new_folder_name``."""
        if self._own_folders & {folder, posixpath.dirname(folder)}:
            self._system.delete(self._path(folder), True)

    def names_in(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def read_json(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, source_path: str, target_path: str) -> None:
        """Rename a fully written file or directory to its final path, so that it becomes visible atomically."""
        if self.exists(target_path) or not self._system.rename(
            self._path(source_path), self._path(target_path)
        ):
            raise ConcurrentWriteError(
                f"{self.locate(target_path)} exists already or can't be created"
            )

    def publish_json(self, path: str, document: dict) -> None:
        """Write a new JSON file to a hidden staging path, then ``publish`` it."""
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        self.publish(staging_path, path)


class CommitLog:
    """A directory of JSON commit files with versions starting at 1. The highest version is the current state."""

    def __init__(self, files: HadoopFileStore, folder: str):
        self._files = files
        self._folder = folder
        self._seen: int | None = None

    def _name(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty. Only the first call lists the directory."""
        version = self._seen
        if version is None:
            stems = (
                name.removesuffix(".json")
                for name in self._files.names_in(self._folder)
            )
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while self._files.exists(self._name(version + 1)):
            version += 1
        self._seen = version
        return version

    def read(self, version: int) -> dict:
        return self._files.read_json(self._name(version))

    def write(self, version: int, document: dict) -> None:
        """Write a commit. Raises ``ConcurrentWriteError`` if another writer has already committed this version."""
        self._files.publish_json(self._name(version), document)
        self._seen = version
