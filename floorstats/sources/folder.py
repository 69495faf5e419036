"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted, non-hidden entries, or an empty list if it is missing."""
        if not self.has(name):
            return []
        # Concatenate the paths in the JVM, since each Py4J call costs as much as listing many files.
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        as_sequence = getattr(self._jvm, "scala.Predef").genericWrapArray
        jvm_paths = as_sequence(to_paths(self._files.listStatus(self._at(name))))
        paths = jvm_paths.mkString("\0").split("\0")
        entries = (path.rpartition("/")[2] for path in paths if path)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was made by another writer")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only on paths that the caller created in this run."""
        self._files.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
