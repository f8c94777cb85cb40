"""Read and write small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class TempDirectory:
    """A randomly named directory, created on initialization and deleted on application exit."""

    def __init__(self, fs: JavaObject, parent: JavaObject, path_class: JavaClass):
        self._path = path_class
        self._system = fs
        self._folder = parent.suffix(f"/touchline-scratch-{uuid.uuid4().hex}")
        fs.mkdirs(self._folder)
        fs.deleteOnExit(self._folder)
        self.path: str = self._folder.toString()

    def keep(self, name: str, location: str) -> None:
        """Move a subdirectory to an unused, permanent location on the same file system."""
        target_path = self._path(location)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(self._folder, name), target_path):
            raise OSError(f"Could not move {self.path}/{name} to {location}")

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._folder, True)


class FileStore:
    """A directory accessed through the Spark session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(str(folder))
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._folder).toString()

    def has_file(self, name: str) -> bool:
        """Return whether `name` is a regular file in this directory."""
        return self._system.isFile(self._path(self._folder, name))

    def has_folder(self, name: str) -> bool:
        """Return whether `name` is a subdirectory of this directory."""
        return self._system.isDirectory(self._path(self._folder, name))

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file in this directory."""
        stream = self._system.open(self._path(self._folder, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        self.create_file(name, json.dumps(content, default=str).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a file from bytes. An existing file is never overwritten."""
        temp_path = self._path(self._folder, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has_file(name) or not self._system.rename(
            temp_path, self._path(self._folder, name)
        ):
            raise FileExistsError(
                f"Another writer has already created {self.uri()}/{name}"
            )

    def new_scratch_folder(self) -> TempDirectory:
        """Create a randomly named temporary subdirectory that is deleted on application exit."""
        return TempDirectory(self._system, self._folder, self._path)
