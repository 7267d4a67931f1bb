"""File operations on any storage Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._make_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._make_path(path).getFileSystem(self._settings)

    @property
    def absolute(self) -> str:
        """The folder's fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._make_path(self.path)).toString()

    def _resolve(self, name: str):
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} would lead out of {self.path}")
        return self._make_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._storage.exists(self._resolve(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subfolder, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        listing = self._storage.listStatus(self._resolve(name))
        names = (entry.getPath().getName() for entry in listing)
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._storage.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Fails if it already exists."""
        with self.scratch() as temp_name:
            stream = self._storage.create(self._resolve(temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move(temp_name, name, replace=False)

    def move(self, source: str, target: str, *, replace: bool) -> None:
        """Rename a file, creating the target's parent folder if needed."""
        source_path = self._resolve(source)
        target_path = self._resolve(target)
        if not self._storage.exists(target_path):
            self._storage.mkdirs(target_path.getParent())
            if not self._storage.rename(source_path, target_path):
                raise OSError(f"Could not rename {source} to {target} in {self.path}")
        elif replace:
            # Only Hadoop's FileContext API can overwrite an existing file in a single rename.
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._storage.getUri(), self._settings
            )
            file_context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(f"{self.path}/{target}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a temporary name, ``draft=<id>``, and delete anything written there on exit."""
        name = f"draft={uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._storage.delete(self._resolve(name), True)

    @contextmanager
    def draft(self, subfolder: str) -> Iterator[str]:
        """Yield a unique name in a subfolder, and delete anything written there only on failure."""
        name = f"{subfolder}/{uuid.uuid4().hex}"
        try:
            yield name
        except BaseException:
            self._storage.delete(self._resolve(name), True)
            raise
