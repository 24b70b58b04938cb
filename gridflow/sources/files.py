"""Basic file operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Default maximum number of bytes per micro-batch for file streams.
BATCH_BYTES = 256 * 2**30


class Folder:
    """A directory on local, HDFS or object storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self, name: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._system.createNewFile(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._locate(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass paths they wrote this run."""
        if not self._system.delete(self._locate(name), True):
            raise OSError(f"Could not remove {name} from {self.path}")
