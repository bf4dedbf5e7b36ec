"""Path operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path and the session whose Hadoop configuration is used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return True if a file or folder exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_mounted(self) -> bool:
        """Return True for a local file system path, including network mounts, as opposed to HDFS or an object store."""
        file_system, _ = self.resolve()
        return file_system.getUri().getScheme() == "file"

    def require_absent(self) -> None:
        """Raise if the path exists, so that a job fails fast rather than at its final write."""
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self.path}")

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def make_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        file_system, path = self.resolve()
        file_system.create(path, False).close()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(path)
        )
        # Fetching one joined string over Py4J is much faster than fetching one object per entry.
        listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\n") if entry
        )

    def move_to(self, target: "Location") -> None:
        """Rename the file or folder."""
        file_system, path = self.resolve()
        if not file_system.rename(path, target.resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
