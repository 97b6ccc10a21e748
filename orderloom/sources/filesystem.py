"""Basic file and directory operations on any file system that Spark is configured for."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options for outputs that don't need Hadoop's ``_SUCCESS`` marker to signal completion.
WITHOUT_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        return sorted(path.rsplit("/", 1)[-1] for path in self._spelled(statuses))

    def names_within(self, directory: str, prefix: str) -> dict[str, list[str]]:
        """Map each non-empty subdirectory starting with ``prefix`` to its entry names."""
        if not self.exists(directory):
            return {}
        prefix_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{prefix}*"
        )
        subdirs = self._paths(self._fs.listStatus(self._path(directory), prefix_filter))
        names_by_subdir: dict[str, list[str]] = {}
        for path in self._spelled(self._fs.listStatus(subdirs)):
            *_, subdir, name = path.split("/")
            names_by_subdir.setdefault(subdir, []).append(name)
        return names_by_subdir

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for readers that lack Spark's configuration."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_lines(self, path: str) -> list[str]:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode().splitlines()

    def write_lines(self, new_file: str, lines: Iterable[str]) -> None:
        with closing(self._fs.create(self._path(new_file), False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raise ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. The caller must have created it in this run."""
        self._fs.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Delete a directory at application exit. The caller must have created it in this run."""
        self._fs.deleteOnExit(self._path(directory))

    def _paths(self, statuses):
        return getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)

    def _spelled(self, statuses) -> list[str]:
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = getattr(self._jvm, "scala.Predef").genericWrapArray(
            self._paths(statuses)
        )
        return paths.mkString("\n").splitlines()
