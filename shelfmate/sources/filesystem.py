"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a path, as required by the catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a path, raising ``FileExistsError`` if the target exists or the rename is rejected."""
    fs, target_path = _get_fs_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise FileExistsError(new_path)


class OwnedFile:
    """A path created by this process. The library only deletes paths it owns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._fs, self._location = _get_fs_and_path(spark, path)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)


class OwnedFolder(OwnedFile):
    """A newly created directory with a unique name."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        super().__init__(
            spark, f"{parent_dir.rstrip('/')}/shelfmate-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._location)


def publish_text(spark: SparkSession, path: str, text: str) -> OwnedFile:
    """Create a file atomically by renaming a temporary file. Fail if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)
    return OwnedFile(spark, path)
