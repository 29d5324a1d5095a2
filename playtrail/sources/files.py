"""Small-file I/O through the Hadoop FileSystem API, supporting any location that Spark can read."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self.file_system.exists(self.path)

    def matching_names(self) -> list[str]:
        """Expand the path as a glob pattern and return the sorted names of the matches."""
        return [
            status.getPath().getName()
            for status in self.file_system.globStatus(self.path) or []
        ]

    def last_matching_name(self) -> str | None:
        """Return the last of ``matching_names`` without fetching the others from the JVM."""
        matches = self.file_system.globStatus(self.path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self.file_system.open(self.path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file. The write is not atomic, so readers may see partial content."""
        stream = self.file_system.create(self.path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new file atomically. With concurrent writers, all but one get ``FileExistsError``."""
        temp_file = Location(
            self._spark, f"{self.path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        temp_file.write_text(text)
        try:
            if self.file_system.getScheme() == "file":
                # On the local file system a rename overwrites the target, whereas a hard link fails if it exists.
                os.link(temp_file.path.toUri().getPath(), self.path.toUri().getPath())
            elif not self.file_system.rename(temp_file.path, self.path):
                raise (FileExistsError if self.exists() else OSError)(
                    f"could not publish {self.uri()}"
                )
        finally:
            self.file_system.delete(temp_file.path, False)
