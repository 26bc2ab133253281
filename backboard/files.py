"""Filesystem operations that Spark's reader and writer do not provide, for any Hadoop-compatible path."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

MAX_EXISTENCE_CHECKS = 256

_HIDDEN_PREFIXES = ("_", ".")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local filesystem path, or None if the path resolves to a scheme other than ``file``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _glob_status(spark: SparkSession, path: str, pattern: str) -> Sequence:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return filesystem.globStatus(hadoop_path) or ()


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of direct children matching a glob, or an empty list if the directory is missing."""
    return [status.getPath().getName() for status in _glob_status(spark, path, pattern)]


def names_backwards(spark: SparkSession, path: str, pattern: str) -> Iterator[str]:
    """Like :func:`list_names`, but fetch each name lazily and in reverse order."""
    statuses = _glob_status(spark, path, pattern)
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def iter_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of directory entries visible to Spark's readers, using a paginated, unordered listing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {path}.")
    if local_path := mounted_path(spark, path):
        with os.scandir(local_path) as entries:
            yield from (
                entry.name
                for entry in entries
                if not entry.name.startswith(_HIDDEN_PREFIXES)
            )
        return
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(_HIDDEN_PREFIXES):
            yield name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether any entry in the directory matches the glob pattern."""
    return bool(_glob_status(spark, path, pattern))


def filter_existing_names(
    spark: SparkSession, path: str, names: Sequence[str]
) -> list[str]:
    """Return the ``names`` that exist under ``path``, using individual checks for small inputs and a listing for large ones."""
    if len(names) <= MAX_EXISTENCE_CHECKS:
        return [name for name in names if exists(spark, f"{path}/{name}")]
    return sorted(set(names).intersection(list_names(spark, path)))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if the file does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


@contextmanager
def working_folder(spark: SparkSession, parent: str, seal: str) -> Iterator[str]:
    """Create a uniquely named staging directory and delete it if the block succeeds.

    ``seal`` names the commit marker that the block writes once the contents are complete. It is
    deleted first so that an interrupted cleanup cannot leave a partial directory that looks committed.
    """
    path = f"{parent}/{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    yield path
    if not filesystem.delete(_resolve_hadoop_path(spark, f"{path}/{seal}")[1], False):
        raise OSError(f"Could not remove {path}/{seal}.")
    filesystem.delete(hadoop_path, True)
