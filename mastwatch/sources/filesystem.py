"""Directory listing and small text file I/O on any file system that Spark supports."""

import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._location, self._fs = hadoop_path(spark, self.path)

    def _resolve(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._resolve(pattern)) or []

    @property
    def uri(self) -> str:
        """The fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
        return self._fs.makeQualified(self._location).toUri().toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.getFileStatus(self._location).isFile()

    def contains(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, in order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def entries(
        self, subfolder: str, recursive: bool = False
    ) -> Iterator[tuple[str, int | None]]:
        """Yield the relative path and size (``None`` for directories) of every entry, unfiltered."""
        for status in self._fs.listStatus(self._resolve(subfolder)):
            name = status.getPath().getName()
            size = None if status.isDirectory() else status.getLen()
            yield name, size
            if recursive and size is None:
                for child_path, child_size in self.entries(
                    f"{subfolder}/{name}", recursive
                ):
                    yield f"{name}/{child_path}", child_size

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; raise ``FileExistsError`` if the target exists."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
