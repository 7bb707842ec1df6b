"""Path and file utilities for any Hadoop-compatible file system available to the session."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import SparkSession

from tillhouse.session import run_concurrently

# By default, streaming file sources skip files more than a week older than the newest file seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_WORK_DIR = "_work"

# Temporary and metadata paths that Spark, Hadoop and this library create alongside data files.
WRITER_ARTIFACT_PATTERN = rf"{_WORK_DIR}|_temporary|_SUCCESS|_spark_metadata|\.spark-staging-[^/]*|\.[^/]*\.crc"


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([directory.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path for readers that expect a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    name = path.rpartition("/")[2]
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path: Callable = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath().rstrip("/")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def url(self, path: str) -> str:
        """Return the URL-encoded `qualified` path, as Spark reports a row's source file."""
        return self._path(self.qualified(path)).toUri().toString().rstrip("/")

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to ``directory``.

        Paths are fetched from the JVM as a single string to avoid several Py4J calls per match.
        """
        statuses = self._fs.globStatus(
            self._path(join(escape_glob(directory), pattern))
        )
        if not statuses:
            return []
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        array_seq = getattr(self._spark._jvm, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("/\0")
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("/\0")
        ]

    def hidden_below(self, directory: str) -> list[str]:
        """Recursively list hidden paths relative to ``directory``, excluding writer artifacts.

        The directory is listed level by level, and only hidden names are transferred to Python.
        """
        hidden_paths = []
        for depth in count():
            statuses = self._fs.globStatus(
                self._path(join(escape_glob(directory), *"*" * (depth + 1)))
            )
            if not statuses:
                return hidden_paths
            for path in self.glob(directory, "*/" * depth + "[_.]*"):
                if is_hidden(path) and not re.search(
                    f"(^|/)({WRITER_ARTIFACT_PATTERN})(/|$)", path
                ):
                    hidden_paths.append(path)

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def modified_at(self, path: str) -> datetime:
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def version(self, directory: str) -> str:
        """Return a fingerprint that changes when the directory is rewritten."""
        if not self.exists(directory):
            return self.qualified(directory)
        return f"{self.qualified(directory)} {self.size(directory)} {self.modified_at(directory)}"

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        target_fs = FileSystem(self._spark, target)._fs
        file_util.copy(
            self._fs,
            self._path(source),
            target_fs,
            self._path(target),
            False,
            target_fs.getConf(),
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target} already exists")
        self.make_folder(destination.getParent().toString())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, such as a marker or metadata file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging directory path under ``parent`` that readers ignore.

        The directory is deleted only if the block succeeds.
        """
        staging_dir = join(parent, _WORK_DIR, uuid.uuid4().hex)
        yield staging_dir
        self._fs.delete(self._path(staging_dir), True)

    def work_folders(self, parent: str) -> list[str]:
        """List the staging directories of running or interrupted jobs under ``parent``."""
        return [join(parent, name) for name in self.glob(parent, f"{_WORK_DIR}/*")]

    def move_parts(self, source: str, target: str, depth: int = 0) -> None:
        """Move part files nested ``depth`` levels deep to ``target``, preserving relative paths."""
        run_concurrently(
            self._spark,
            lambda name: self.move(join(source, name), join(target, name)),
            self.glob(source, "*/" * depth + "part-*"),
        )

    @contextmanager
    def adding_to(self, target: str, depth: int = 0) -> Iterator[str]:
        """Yield a staging directory, then move its part files at ``depth`` into ``target``.

        Spark's append mode shares one temporary directory between all writers to a path, so it can
        commit orphaned files from a crashed application along with its own output.
        """
        with self.work_folder(target) as staging_dir:
            yield staging_dir
            self.move_parts(staging_dir, target, depth)
