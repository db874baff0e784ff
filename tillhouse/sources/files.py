"""Hadoop FileSystem wrapper for any directory accessible to the Spark session."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Files:
    """File operations that the DataFrame API does not provide. Names are relative to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(folder)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        # Prefix with "./" so Hadoop does not parse the text before a colon as a URI scheme.
        return self._hadoop_path(
            self._folder, f"./{name}" if ":" in name and ":/" not in name else name
        )

    def location(self) -> str:
        """Return the directory's fully qualified path, including its scheme."""
        return self._system.makeQualified(self._folder).toString()

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._path(name))

    def size(self, name: str = ".") -> int:
        return self._system.getContentSummary(self._path(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching the glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def walk(self, prefix: str = "") -> Iterator[str]:
        """List files recursively, including hidden ones. Makes a few Py4J calls per directory and none per file."""
        statuses = self._system.listStatus(self._path(prefix or "."))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        for path, status_text in zip(self._as_texts(paths), self._as_texts(statuses)):
            name = prefix + path.rpartition("/")[2]
            yield from (
                self.walk(f"{name}/")
                if "isDirectory=true" in status_text.replace(path, "")
                else [name]
            )

    def _as_texts(self, java_array) -> list[str]:
        """Return the elements of a Java array as strings, fetched in one call."""
        joined = (
            getattr(self._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []

    def copy(self, name: str, target: str) -> None:
        """Copy a file to ``target``, an absolute path on any file system, preserving its modification time."""
        # LocalFileSystem stores checksums in sidecar files and cannot build their paths for names containing a colon.
        is_local = self._system.getClass().getSimpleName() in (
            "LocalFileSystem",
            "ProxyLocalFileSystem",
        )
        source_fs = self._system
        hadoop_conf = self._system.getConf()
        if is_local:
            source_fs = getattr(self._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
            source_fs.initialize(self._system.getUri(), hadoop_conf)
        source_path = self._path(name)
        target_path = self._hadoop_path(target)
        target_fs = target_path.getFileSystem(hadoop_conf)
        streams = source_fs.open(source_path), target_fs.create(target_path)
        getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
            *streams, hadoop_conf
        )
        target_fs.setTimes(
            target_path, source_fs.getFileStatus(source_path).getModificationTime(), -1
        )

    def make_folder(self, name: str = ".") -> None:
        self._system.mkdirs(self._path(name))

    def make_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._folder.toString())
        self.make_folder()
        self._system.deleteOnExit(self._folder)

    def remove_temporary(self) -> None:
        """Delete the directory now if this application created it with ``make_temporary``; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._folder):
            self._system.delete(self._folder, True)

    def move(self, name: str, target: str) -> None:
        """Move a path with a single rename, failing if ``target`` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(name), self._path(target)
        ):
            raise FileExistsError(
                f"cannot move {name} to {self._path(target).toString()}"
            )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
