"""Path operations for any file system that Spark supports."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop file systems."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def make_folder(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create an empty file. It has no content, so readers never see a partial write."""
        file_system, path = self.hadoop()
        file_system.create(path, True).close()

    def modified_ms(self) -> int:
        file_system, path = self.hadoop()
        return file_system.getFileStatus(path).getModificationTime()

    def set_modified_ms(self, mtime_ms: int) -> None:
        file_system, path = self.hadoop()
        file_system.setTimes(path, mtime_ms, -1)
        if self.modified_ms() != mtime_ms:
            raise OSError(
                f"the file system of {self.path} does not let modification times be set"
            )

    def move_to(self, target: "Location") -> None:
        file_system, path = self.hadoop()
        if not file_system.rename(path, target.hadoop()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
