"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        if set(self.root) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read {self.root} as a pattern instead of a folder."
            )
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def location(self) -> str:
        """Return the folder's normalised, fully qualified URI."""
        return self._fs.makeQualified(self._hadoop_path(self.root)).toString()

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._locate(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def last(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sorted order, or None if nothing matches."""
        matches = self._fs.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._locate(pattern)) or ()
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder; raise ``FileExistsError`` if the destination exists."""
        self._fs.mkdirs(self._locate(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
