"""Change tracking between layers: a log of changed runs and a high-water mark for consumer progress."""

from collections.abc import Iterator
from contextlib import contextmanager
from textwrap import wrap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backboard import files, schemas
from backboard.session import materialize


class HighWaterMark:
    """A monotonically increasing position. Each update creates an empty marker file, so it is atomic.

    12,345 is stored as ``3/01/23/45``: the depth, then two digits per level. Finding the highest
    position lists one folder of at most 100 entries per level, regardless of the number of updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def position(self) -> int:
        """Return the highest recorded position, or 0 if there is none."""
        for depth in files.names_backwards(self.spark, self.path, "[0-9a]"):
            for digits in self._descending(f"{self.path}/{depth}", int(depth, 16)):
                return int(digits)
        return 0

    def move_to(self, position: int) -> None:
        """Mark everything up to ``position`` as processed. The position must be non-negative."""
        digits = str(position)
        levels = wrap("0" * (len(digits) % 2) + digits, 2)
        files.touch(self.spark, "/".join([self.path, f"{len(levels):x}", *levels]))

    def _descending(self, folder: str, depth: int) -> Iterator[str]:
        """Yield the positions under a folder, highest first, skipping folders left empty by an interrupted write."""
        for name in files.names_backwards(self.spark, folder, "[0-9][0-9]"):
            suffixes = (
                self._descending(f"{folder}/{name}", depth - 1) if depth > 1 else [""]
            )
            yield from (name + suffix for suffix in suffixes)


class ChangeLog:
    """A versioned log of the runs that a layer has written. Versions start at 1."""

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType = schemas.RUNS
    ):
        self.spark = spark
        self.path = path
        self._columns = columns
        self._completed = HighWaterMark(spark, f"{path}/completed")

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._completed.position()

    @contextmanager
    def writing(self, runs: DataFrame) -> Iterator[DataFrame]:
        """Log the distinct ``runs`` that the ``with`` block writes, and yield the persisted copy.

        The entry is written before the block and committed after it, so consumers never act before
        the data exists. The runs of an interrupted write become visible with the next commit.
        """
        version = self.latest() + 1
        while files.exists(self.spark, self._folder(version)):
            version += 1
        runs.to(self._columns).write.parquet(self._folder(version))
        yield self.runs_between(version - 1, version)
        self._completed.move_to(version)

    def runs_between(self, after: int, up_to: int) -> DataFrame:
        """Return the distinct runs logged between versions ``after`` (exclusive) and ``up_to`` (inclusive)."""
        if after > up_to:
            raise ValueError(
                f"{self.path} has no change {after}. If its layer was made anew, so must be the next."
            )
        paths = [self._folder(version) for version in range(after + 1, up_to + 1)]
        runs = self.spark.read.schema(self._columns).parquet(*paths)
        return runs if len(paths) == 1 else materialize(runs.distinct())

    def _folder(self, version: int) -> str:
        return f"{self.path}/change-{version}"
