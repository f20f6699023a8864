"""Folder metadata access for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files that yield no rows.

    The result is built from the scan's existing file listing without leaving the JVM.
    """
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A Hadoop FileSystem wrapper for listing a folder and reading and writing small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._file_system.exists(self._entry(name))

    def depth(self) -> int:
        """Return the folder's depth from the file system root."""
        return self._file_system.makeQualified(self._path_class(self.path)).depth()

    def is_file(self, name: str) -> bool:
        """Return whether the folder contains a file with this name."""
        return self._file_system.isFile(self._entry(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._file_system.listStatus(self._entry(subfolder))
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def numbers(self, subfolder: str, prefix: str = "") -> list[int]:
        """Parse the numbers from subfolder entries named ``<prefix><number>[.<extension>]``."""
        matches = (
            re.fullmatch(rf"{prefix}(\d+)(\.\w+)?", name)
            for name in self.names(subfolder)
        )
        return [int(match[1]) for match in matches if match]

    def matches(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        statuses = self._file_system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return statuses is not None and len(statuses) > 0

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        self.add_file(name, text.encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        with self.draft_of(name) as staging_path:
            stream = self._file_system.create(self._path_class(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def draft_of(self, name: str) -> Iterator[str]:
        """Yield a staging path that Spark's readers ignore, renaming it to ``name`` on success."""
        staging_path = (
            f"{self.path}/{name}".rpartition("/")[0] + f"/_draft-{uuid.uuid4().hex}"
        )
        yield staging_path
        if not self._file_system.rename(
            self._path_class(staging_path), self._entry(name)
        ):
            raise OSError(f"Could not create {self.path}/{name}")

    def temporary_path(self, prefix: str) -> str:
        """Return a unique temporary path in the folder that is deleted when Spark exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._entry(name))
        self._file_system.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}/data"

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")
