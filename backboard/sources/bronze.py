"""Bronze layer: raw shot messages, one per line, partitioned into ``game_id=/run_id=/date=`` folders."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from datetime import date
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backboard import files, schemas
from backboard.functions import paths
from backboard.operators.bronze import extract_runs_from_paths
from backboard.operators.joins import matching
from backboard.schemas import LONG, RUN_KEY, STRING, schema
from backboard.session import (
    bundled_listing,
    coalesce_scan,
    materialize,
    empty_dataframe,
    new_scratch_path,
)
from backboard.sources.changes import ChangeLog
from backboard.sources.layout import Layout, layout_by_run
from backboard.sources.run_files import append_run_files
from backboard.sources.tables import Table

# Maximum number of folders whose file listings are held in memory at a time.
FOLDERS_PER_SCAN = 100_000

_LINES_SCHEMA = schema(object_path=STRING, line_text=STRING)
_FILES_SCHEMA = schema(object_path=STRING, length=LONG)


class Bronze(ABC):
    """Storage-agnostic interface for reading bronze JSON Lines files."""

    spark: SparkSession

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every line as ``object_path`` and ``line_text``."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``object_path`` of every file, and a ``length`` that changes when the file grows."""

    @abstractmethod
    def lines_in(self, folders: DataFrame) -> DataFrame:
        """Return the lines in the run folders listed in the ``folder`` column."""

    @abstractmethod
    def lines_of(self, runs: DataFrame) -> DataFrame:
        """Return the lines in all folders whose path matches one of ``runs``."""

    def runs(self) -> DataFrame:
        """Return the runs that have a folder, without reading file contents."""
        return extract_runs_from_paths(self.listing())


class BronzeFolder(Bronze):
    """Bronze stored as text files under an append-only root folder.

    ``changes`` logs the runs that each ingestion appended to, with a lower bound on their line count in
    ``lines``, and ``index`` holds all runs so far. Together they avoid listing unrelated folders to find or read runs.
    Bronze written by another tool has no change log and falls back to file listing until :meth:`adopt` indexes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("Bronze needs a location.")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.changes = ChangeLog(
            spark, f"{self.path}/_changes", schema(schemas.RUNS, lines=LONG)
        )
        self.index = Table(
            spark,
            f"{self.path}/_index",
            schemas.RUNS,
            Layout("game_id", tuple(RUN_KEY), span=1 << 24),
        )
        self._adopted = Table(
            spark,
            f"{self.path}/_adopted",
            schema(schemas.RUNS, folder=STRING),
            layout_by_run(),
        )

    def is_logged(self) -> bool:
        """Return whether this library has ingested or adopted any data at this path."""
        return self.changes.latest() > 0

    def lines(self) -> DataFrame:
        return self._scan(
            files.iter_visible_names(self.spark, self.path), self._read, _LINES_SCHEMA
        )

    def listing(self) -> DataFrame:
        return self._scan(
            files.iter_visible_names(self.spark, self.path), self._list, _FILES_SCHEMA
        )

    def runs(self) -> DataFrame:
        return self.index.read().distinct() if self.is_logged() else super().runs()

    def lines_in(self, folders: DataFrame) -> DataFrame:
        names = (
            folder
            for (folder,) in folders.select("folder").distinct().toLocalIterator()
        )
        return self._scan(names, self._read, _LINES_SCHEMA)

    def lines_of(self, runs: DataFrame) -> DataFrame:
        runs = runs.select(*RUN_KEY).dropna()
        if not self.is_logged():
            return self.lines_in(matching(with_run_folder(self.listing()), runs))
        folders = runs.withColumn("folder", paths.canonical_run_folder())
        return self.lines_in(
            folders.union(self._adopted.read_matching(runs))
            if self._adopted.exists()
            else folders
        )

    def adopt(self) -> None:
        """Index existing run folders from any writer and log their runs as changed. No files are moved."""
        if files.exists(self.spark, self.path) and any(
            files.iter_visible_names(self.spark, self.path)
        ):
            self._adopted.overwrite(
                with_run_folder(self.listing()).select(*RUN_KEY, "folder").distinct()
            )
            discovered_runs = (
                self._adopted.read().groupBy(*RUN_KEY).agg(F.count("*").alias("lines"))
            )
            with self.changes.writing(discovered_runs) as logged_runs:
                self.index.append(logged_runs.select(*RUN_KEY))

    def adopted_runs(self) -> DataFrame:
        """Return the runs whose folders were discovered by :meth:`adopt`."""
        return self._adopted.read().select(*RUN_KEY).distinct()

    def landed(self) -> DataFrame:
        """Return the lines stored by :meth:`write`, with their game, run and date partition values."""
        return _extract_partition_columns(
            self.lines()
            if files.exists(self.spark, self.path)
            else empty_dataframe(self.spark, _LINES_SCHEMA)
        )

    def write(
        self, shots: DataFrame, landing_date: date, batch_id: int, again: bool = False
    ) -> None:
        """Append the raw ``msg_value`` of decoded shots, in files named after the batch.

        Set ``again`` when retrying a batch that may have been partially written. The folders of the
        batch's runs are then read, and only the missing lines are appended.
        """
        lines = shots.select(*RUN_KEY, F.col("msg_value").alias("line_text"))
        prefix = f"shots-{batch_id}"
        if again:
            existing_lines = self.lines_in(
                lines.select(paths.canonical_run_folder().alias("folder"))
            )
            already_written = _extract_partition_columns(
                existing_lines.filter(F.col("object_path").contains(f"/{prefix}-"))
            ).drop("date")
            lines = materialize(lines.exceptAll(already_written))
        append_run_files(
            lines.withColumn("date", F.lit(landing_date)), self.path, prefix
        )

    def _scan(
        self,
        names: Iterator[str],
        load: Callable[[list[str]], DataFrame],
        columns: StructType,
    ) -> DataFrame:
        """Load the files under ``names`` in batches, using a scratch table if the first batch is full."""
        batch = list(islice(names, FOLDERS_PER_SCAN))
        if len(batch) < FOLDERS_PER_SCAN:
            return self._load_present(batch, load, columns)
        scratch_path = new_scratch_path(self.spark, "bronze")
        while batch:
            self._load_present(batch, load, columns).write.mode("append").parquet(
                scratch_path
            )
            batch = list(islice(names, FOLDERS_PER_SCAN))
        return self.spark.read.schema(columns).parquet(scratch_path)

    def _load_present(
        self,
        names: list[str],
        load: Callable[[list[str]], DataFrame],
        columns: StructType,
    ) -> DataFrame:
        """Load the paths that exist. Check them sequentially only if Spark's parallel check fails."""
        if not names:
            return empty_dataframe(self.spark, columns)
        try:
            with bundled_listing(self.spark):
                return coalesce_scan(
                    load([files.escape_glob(f"{self.path}/{name}") for name in names])
                )
        except AnalysisException as error:
            existing_names = [
                name
                for name in names
                if files.exists(self.spark, f"{self.path}/{name}")
            ]
            if error.getCondition() != "PATH_NOT_FOUND" or existing_names == names:
                raise
            return self._load_present(existing_names, load, columns)

    def _read(self, input_paths: list[str]) -> DataFrame:
        raw_lines = self.spark.read.text(
            input_paths, lineSep="\n", recursiveFileLookup=True
        )
        # Escape plus signs first, since URL decoding would turn them into spaces.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        return raw_lines.select(
            self._below_root(path), F.col("value").alias("line_text")
        )

    def _list(self, input_paths: list[str]) -> DataFrame:
        file_listing = self.spark.read.load(
            input_paths, format="binaryFile", recursiveFileLookup=True
        )
        return file_listing.select(self._below_root(F.col("path")), "length")

    def _below_root(self, path: Column) -> Column:
        """Return the path relative to the root, so that the root itself is never parsed as a run or a date."""
        depth = len(
            [
                part
                for part in files.qualify_path(self.spark, self.path).split("/")
                if part
            ]
        )
        return F.regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "").alias(
            "object_path"
        )


class BronzeArchive(Bronze):
    """Bronze stored as a table of lines and their source file paths.

    Storing it as Parquet avoids the overhead of many small files.
    """

    def __init__(self, lines: DataFrame):
        self.spark = lines.sparkSession
        self._lines = lines.select(*_LINES_SCHEMA.names)

    def lines(self) -> DataFrame:
        return self._lines

    def listing(self) -> DataFrame:
        return self._lines.groupBy("object_path").agg(F.count("*").alias("length"))

    def lines_in(self, folders: DataFrame) -> DataFrame:
        return matching(with_run_folder(self._lines), folders.select("folder")).select(
            *_LINES_SCHEMA.names
        )

    def lines_of(self, runs: DataFrame) -> DataFrame:
        return matching(with_run_folder(self._lines), runs.select(*RUN_KEY)).select(
            *_LINES_SCHEMA.names
        )

    def as_json_lines(self, path: str) -> "BronzeArchive":
        """Write one JSON Lines file per task, keeping each line's original path as a column, and read them back."""
        self._lines.write.json(path)
        return BronzeArchive(self.spark.read.schema(_LINES_SCHEMA).json(path))

    def unpack(self, path: str) -> BronzeFolder:
        """Write every run's lines in the standard partition layout under ``path``, which must not exist."""
        if files.exists(self.spark, path):
            raise FileExistsError(f"{path} is there already.")
        append_run_files(
            _extract_partition_columns(with_run_folder(self._lines)), path, "part"
        )
        return BronzeFolder(self.spark, path)


def with_run_folder(df: DataFrame) -> DataFrame:
    """Add ``folder`` and the run key parsed from ``object_path``, dropping rows outside a run folder."""
    path = F.col("object_path")
    return df.select(
        "*",
        *paths.extract_partition_ids(path),
        paths.extract_run_folder(path).alias("folder"),
    ).dropna(subset=RUN_KEY)


def _extract_partition_columns(lines: DataFrame) -> DataFrame:
    path = F.col("object_path")
    return lines.select(
        *paths.extract_signed_partition_ids(path),
        paths.extract_partition_date(path).alias("date"),
        "line_text",
    )
