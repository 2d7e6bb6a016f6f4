"""Helpers around the Hadoop FileSystem API that work on any file system Spark can access."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def change_suffixes(spark: SparkSession, path: str, old: str, new: str) -> None:
    """Replace the file suffix `old` with `new` in a newly written directory, since Spark's writers cannot set it."""
    for name in list_child_names(spark, path):
        if name.endswith(old):
            file_system, source = _get_fs_and_path(spark, f"{path}/{name}")
            if not file_system.rename(
                source,
                _get_fs_and_path(spark, f"{path}/{name.removesuffix(old)}{new}")[1],
            ):
                raise OSError(f"Could not rename {path}/{name}.")


def list_data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the sizes in bytes of the files directly inside a directory, excluding Spark's hidden files."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return [
        file.getLen()
        for file in file_system.listStatus(hadoop_path)
        if file.getPath().getName()[0] not in "._"
    ]


class NewFolder:
    """A newly created directory. The path must not already exist, so the caller can safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class TemporaryFolder(NewFolder):
    """A new, randomly named directory under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/waypost-{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._location)
