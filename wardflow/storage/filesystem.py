"""Lightweight metadata operations on the Hadoop file system that Spark resolves for a path."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the path with its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def resolved(self, path: str) -> str:
        """Resolve an existing path to its real location, for readers unaware of mount tables."""
        return self._fs.resolvePath(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def subfolders(self, folder: str, depth: int) -> list[str]:
        """Return the relative paths of the folders exactly ``depth`` levels below ``folder``."""
        statuses = self._fs.listStatus(self._path(folder))
        names = sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        if depth == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self.subfolders(f"{folder}/{name}", depth - 1)
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def make_own_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a temporary folder under ``parent``, deleted when the Spark application exits."""
        path = self.qualified(f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return OwnFolder(path, self._fs, self._path)


class OwnFolder:
    """A temporary folder owned by this run. The library never deletes outside such folders."""

    def __init__(self, path: str, hadoop_fs, hadoop_path_cls):
        self.path = path
        self._fs = hadoop_fs
        self._location = hadoop_path_cls(path)

    def discard(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
