"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    file_system, target = _resolve(spark, pattern)
    return bool(file_system.globStatus(target))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders matching a glob pattern."""
    file_system, target = _resolve(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(target) or []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(target)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents, unless they exist."""
    file_system, target = _resolve(spark, folder)
    file_system.mkdirs(target)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file as a stream, failing if the target exists."""
    delete_source = False
    overwrite = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_resolve(spark, source),
        *_resolve(spark, target),
        delete_source,
        overwrite,
        hadoop_conf,
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist, but its parent folder must."""
    file_system, source_path = _resolve(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, _resolve(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it exists."""
    file_system, target = _resolve(spark, path)
    with closing(file_system.create(target, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, target = _resolve(spark, path)
    with closing(file_system.open(target)) as stream:
        return stream.readAllBytes().decode()


class ManagedFolder:
    """A folder created and owned by this process. Pre-existing folders are never deleted.

    It is deleted when the application exits, unless `remove` is called first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._target = _resolve(spark, path)
        if self._file_system.exists(self._target):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._target)
        self._file_system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._target, True)
        self._file_system.cancelDeleteOnExit(self._target)
