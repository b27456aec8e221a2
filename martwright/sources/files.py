"""Utilities for folders and small control files on any Hadoop-compatible file system."""

import re
import uuid
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

from martwright.session import get_shared_folder

# Name prefix for in-progress files and folders in locations that readers may scan.
DRAFT = "_draft"
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A path on a Hadoop file system: a mounted disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString())

    def qualified(self) -> str:
        """Return the fully qualified path, suitable for use in another session."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or [] if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def partitions(self, column: str) -> dict[str, str | None]:
        """Map each partition folder name for `column` to its partition value."""
        prefix = f"{column}="
        folders = [name for name in self.names() if name.startswith(prefix)]
        values = {name: unquote(name.removeprefix(prefix)) for name in folders}
        return {
            name: None if value == _NULL_PARTITION else value
            for name, value in values.items()
        }

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically via a temporary file. It must not exist yet."""
        temp_file = self.parent / f"{DRAFT}-{uuid.uuid4().hex}"
        temp_file.write_bytes(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder, raising `FileExistsError` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def scan_paths(self) -> list[str]:
        """Return the Spark reader paths for this folder, so that a missing one reads as empty."""
        return [literal_path(self.path)] if self.exists() else []

    def relative_file_path(self) -> Column:
        """Return the path of the file being scanned, relative to this folder."""
        prefix = self._fs.makeQualified(self._path).toUri().getPath()
        encoded = regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?", "")
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return substr(decoded, lit(len(prefix) + 2))


class OwnFolder(Location):
    """A folder with a unique random name, so it contains only files written by its creator.

    The library never deletes anything else. As a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Delete the folder recursively, or only the entry `name` inside it."""
        self._fs.delete((self / name)._path, True)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def work_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a unique folder for a job's intermediate data, under the cluster's shared folder."""
    return OwnFolder(spark, f"{get_shared_folder(spark)}/martwright", prefix)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
