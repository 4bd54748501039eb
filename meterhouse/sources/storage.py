"""File system utilities not covered by the DataFrame API, for any Hadoop-compatible storage."""

from contextlib import closing
from hashlib import sha256
from posixpath import join
from uuid import uuid4

from pyspark.sql import SparkSession

HADOOP_PATH = "org.apache.hadoop.fs.Path"
HIDDEN_PREFIXES = ("_", ".")
ATOMIC_MOVE_SCHEMES = ("file:", "hdfs:")


def _resolve(spark: SparkSession, location):
    path = getattr(spark._jvm, HADOOP_PATH)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _resolve(spark, spark._jvm.java.net.URI(uri))
    return file_system.getFileStatus(path).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Like ``list_names``, but exclude the hidden entries that Spark ignores."""
    return [
        name
        for name in list_names(spark, folder)
        if not name.startswith(HIDDEN_PREFIXES)
    ]


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the name, size and modification time of a file, or of all files under a folder."""
    file_system, path = _resolve(spark, location)
    files = file_system.listFiles(path, True)
    metadata = []
    while files.hasNext():
        file = files.next()
        metadata.append(
            (file.getPath().getName(), file.getLen(), file.getModificationTime())
        )
    return sha256(repr(sorted(metadata)).encode()).hexdigest()


def any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one data file directly in a folder, if any, without a full listing."""
    file_system, path = _resolve(spark, folder)
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(HIDDEN_PREFIXES):
            return join(folder, name)
    return None


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def add_text_file(spark: SparkSession, folder: str, text: str) -> None:
    """Write a uniquely named text file that becomes visible only once it is complete."""
    name = uuid4().hex
    file_system, path = _resolve(spark, join(folder, f"_{name}"))
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    move(spark, join(folder, f"_{name}"), join(folder, name))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def supports_atomic_rename(spark: SparkSession, location: str) -> bool:
    """Return whether folder renames are known to be atomic. Object stores rename file by file."""
    return qualify_path(spark, location).startswith(ATOMIC_MOVE_SCHEMES)


class ManagedFolder:
    """A new, uniquely named folder in ``parent``. This module never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = join(parent, f"meterhouse_{uuid4().hex}")
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = ManagedFolder(spark, parent)
    folder.remove_at_exit()
    return folder.location
