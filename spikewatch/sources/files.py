"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyarrow import fs
from pyspark.sql import SparkSession

# Spark's batch and streaming readers ignore names that start with an underscore.
STAGING_DIR = "_staging"
RETIRED_DIR = "_retired"

_RENAME_THREADS = 8
_RENAME_CHUNK_SIZE = 10_000


class FileSystemClient:
    """Lists and renames files using the session's Hadoop configuration. Never reads or writes file contents."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        hadoop_fs, hadoop_path = self._resolve(path)
        return hadoop_fs.exists(hadoop_path)

    def _entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        hadoop_fs, hadoop_path = self._resolve(folder)
        if hadoop_fs.exists(hadoop_path):
            for status in hadoop_fs.listStatus(hadoop_path):
                name = status.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name, status.isDirectory()

    def names(self, folder: str) -> Iterator[str]:
        """Yield the names of non-hidden entries directly in ``folder``, or nothing if it does not exist."""
        return (name for name, _ in self._entries(folder))

    def data_files(self, folder: str) -> Iterator[str]:
        """Recursively yield the relative paths of non-hidden files under ``folder``."""
        for name, is_dir in self._entries(folder):
            if is_dir:
                yield from (
                    f"{name}/{child_path}"
                    for child_path in self.data_files(f"{folder}/{name}")
                )
            else:
                yield name

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the relative paths in ``folder`` that match the glob ``pattern``."""
        hadoop_fs, glob = self._resolve(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + f"/{pattern}"
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in hadoop_fs.globStatus(glob) or ()
        ]

    def make_folder(self, folder: str) -> None:
        hadoop_fs, hadoop_path = self._resolve(folder)
        if not hadoop_fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {folder}")

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including the scheme."""
        hadoop_fs, hadoop_path = self._resolve(path)
        return hadoop_fs.makeQualified(hadoop_path).toString()

    def for_tasks(self, folder: str) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path for ``folder``, for use in Python tasks."""
        uri = self.uri(folder)
        if uri.startswith("file:"):
            return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

    def make_new_folder(self, folder: str) -> str:
        """Create a folder that must not exist yet, and return its URI."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        return self.uri(folder)

    def make_folder_until_exit(self, folder: str) -> str:
        """Create a temporary folder that is deleted on process exit, and return its URI."""
        uri = self.make_new_folder(folder)
        hadoop_fs, hadoop_path = self._resolve(uri)
        hadoop_fs.deleteOnExit(hadoop_path)
        return uri

    def touch(self, path: str) -> None:
        hadoop_fs, hadoop_path = self._resolve(path)
        hadoop_fs.create(hadoop_path).close()

    def rename(self, source: str, target: str) -> None:
        hadoop_fs, hadoop_path = self._resolve(source)
        if not hadoop_fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def rename_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Rename ``(source, target)`` pairs in parallel, creating parent folders as needed."""
        moves = iter(moves)
        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            while chunk := list(islice(moves, _RENAME_CHUNK_SIZE)):
                list(
                    pool.map(
                        self.make_folder,
                        {posixpath.dirname(target) for _, target in chunk},
                    )
                )
                list(pool.map(self.rename, *zip(*chunk)))

    def move_data(self, source: str, target: str) -> None:
        """Move data files from ``source`` to ``target``, preserving relative paths. Idempotent."""
        self.rename_all(
            (f"{source}/{name}", f"{target}/{name}") for name in self.data_files(source)
        )

    def discard(self, staging_path: str) -> None:
        """Recursively delete a staging folder. The caller must have named and created it in this run."""
        hadoop_fs, hadoop_path = self._resolve(staging_path)
        hadoop_fs.delete(hadoop_path, True)
