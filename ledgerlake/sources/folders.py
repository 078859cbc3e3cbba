"""Lightweight file operations on any Spark-supported file system, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for paths, directory listings and small text files. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def create(self, path: str) -> None:
        filesystem, hadoop_path = self._locate(path)
        filesystem.mkdirs(hadoop_path)

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        filesystem, hadoop_path = self._locate(path)
        if not filesystem.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raise ``FileExistsError`` if the target exists or the rename fails."""
        filesystem, target_path = self._locate(target)
        if filesystem.exists(target_path) or not filesystem.rename(
            self._locate(source)[1], target_path
        ):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        """Recursively delete ``path``. Use only for intermediate tables that this process named and wrote itself."""
        filesystem, hadoop_path = self._locate(path)
        filesystem.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write a new text file. Raise ``FileExistsError`` if ``path`` already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        filesystem, hadoop_path = self._locate(temp_path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
