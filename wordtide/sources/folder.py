"""A minimal Hadoop FileSystem wrapper that works on any file system Spark can access."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. Instantiating it creates nothing on disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def has_child(self, pattern: str) -> bool:
        """Return whether the name of any direct child matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._location))

    def make(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def make_scratch(self, prefix: str) -> "Folder":
        """Create a uniquely named temporary subfolder that is deleted when Spark exits."""
        scratch_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make()
        self._files.deleteOnExit(scratch_dir._location)
        return scratch_dir

    def draft(self) -> "Folder":
        """Return a new staging subpath, hidden from Spark readers, to write to and then rename."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        if len(statuses) == 0:
            return []
        # Fetch all paths as one "{path,path}" string; a Py4J call per entry is slow on long logs.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def move_to(self, target: "Folder") -> None:
        """Atomically rename this path; an existing target is never overwritten."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self} to {target}")

    def read_note(self, name: str) -> Any:
        """Read and parse a small JSON file in this folder."""
        input_stream = self._files.open((self / name)._location)
        try:
            return json.loads(input_stream.readAllBytes())
        finally:
            input_stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a value to a small JSON file in this folder."""
        staging_file = self.draft()
        output_stream = self._files.create(staging_file._location, False)
        try:
            output_stream.write(json.dumps(value).encode())
        finally:
            output_stream.close()
        staging_file.move_to(self / name)

    @cached_property
    def _location(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)
