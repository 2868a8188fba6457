"""File and folder operations on any file system that Spark is configured for."""

from __future__ import annotations

import posixpath
import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for pyarrow by percent-encoding it and mapping ``s3a`` and ``s3n`` to ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", quote(uri, safe=":/@%"))


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a pyarrow file system and path for Python workers, which have no JVM access."""
    return FileSystem.from_uri(to_arrow_uri(uri))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _list_entries(spark: SparkSession, folder: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _list_entries(spark, folder))


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` is not empty, so output never overwrites or mixes with existing data."""
    if _list_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly inside ``folder``."""
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in _list_entries(spark, folder)
        if entry.isFile()
    }


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if ``destination`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


class UniqueFolder:
    """A path with a unique random suffix, so it can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self.path = posixpath.join(parent, f"{purpose}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


class FolderReservation:
    """Reserves a folder that does not exist yet by writing an in-progress marker that tells readers to skip it."""

    def __init__(self, spark: SparkSession, folder: str, marker: str):
        if exists(spark, folder):
            raise FileExistsError(folder)
        write_text(spark, marker, "")
        self._spark = spark
        self._made = folder, marker

    def withdraw(self) -> None:
        """Release the reservation by deleting its own folder and then its marker."""
        for path in self._made:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if ``path`` already exists."""
    temp_file = UniqueFolder(spark, posixpath.dirname(path), ".draft")
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_file.path)
    try:
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        rename(spark, temp_file.path, path)
    finally:
        temp_file.discard()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
