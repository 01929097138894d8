"""Basic file operations on any Hadoop-compatible file system that Spark is configured for."""

from pyspark.sql import SparkSession

# Spark's marker for a completed batch write, and the metadata log that lists a streaming sink's files.
SUCCESS_MARKER = "_SUCCESS"
SINK_LOG = "_spark_metadata"

# Writer options for output that a resumed job checks with `is_complete`. Some clusters disable the marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class FilePath:
    """A local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "FilePath":
        return FilePath(self._spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def absolute(self) -> str:
        """Return the fully qualified URI, so that the catalog does not resolve it against its warehouse."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def children(self) -> list["FilePath"]:
        """List non-hidden entries sorted by name, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_into(self, target_dir: "FilePath") -> None:
        if not self._files.rename(self._path, (target_dir / self.name)._path):
            raise OSError(f"Could not move {self} into {target_dir}.")

    def move_files_into(self, target_dir: "FilePath") -> None:
        """Recursively move all non-hidden files into `target_dir`, preserving their relative paths."""
        target_dir.make_folder()
        for child in self.children():
            if child.is_file():
                child.move_into(target_dir)
            else:
                child.move_files_into(target_dir / child.name)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the running job."""
        self._files.delete(self._path, True)
