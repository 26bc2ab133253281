"""Partitioned Parquet tables that support replacing rows by key.

Rows with new keys are appended. Replacing existing rows rewrites their partitions, as defined by
:mod:`backboard.sources.layout`. Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backboard import files
from backboard.operators.joins import matching, not_matching
from backboard.schemas import INT, LONG, schema
from backboard.session import bundled_listing, materialize, empty_dataframe
from backboard.sources.layout import PARTITION_COLUMN, Layout, KeyScope

BATCH_ID_COLUMN = "batch_id"

_PARTITION_PATH_PATTERN = f"/{PARTITION_COLUMN}=([0-9]+)/[^/]+$"
_IS_NEW_COLUMN = "_is_new"
_COMPLETE, _RECOVERED = "_COMPLETE", "_RECOVERED"


class SchemaConflictError(TypeError):
    """A write would change the type of an existing column."""


class InterruptedWriteError(RuntimeError):
    """A writer was interrupted while committing staged partitions."""


class Table:
    """A table with a declared schema and additive schema evolution."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType,
        layout: Layout,
    ):
        if not path:
            raise ValueError("A table needs a location.")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.declared = declared_schema
        self.layout = layout
        self._added_columns = f"{self.path}/_schema/added_columns"
        self._copies = f"{self.path}/_copies"

    def exists(self) -> bool:
        """Return whether the table has been written to, even with no rows."""
        return files.exists(self.spark, self.path)

    def schema(self) -> StructType:
        """Return the declared schema, followed by any columns added by later writes."""
        if not files.exists(self.spark, self._added_columns):
            return self.declared
        added_schema = (
            self.spark.read.option("mergeSchema", True)
            .parquet(self._added_columns)
            .schema
        )
        return StructType(
            [
                *self.declared,
                *(
                    field
                    for field in added_schema
                    if field.name not in self.declared.names
                ),
            ]
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._scan([self.path] if self.exists() else [])

    def read_folders(self, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        existing_dirs = files.filter_existing_names(
            self.spark,
            self.path,
            [f"{PARTITION_COLUMN}={partition}" for partition in partitions],
        )
        return self._scan([f"{self.path}/{name}" for name in existing_dirs])

    def read_matching(self, keys: DataFrame | KeyScope) -> DataFrame:
        """Read the rows that match ``keys`` on all its columns, scanning only the relevant partitions."""
        scope = self.layout.locate(keys)
        return matching(
            self.read_folders(scope.folders).filter(scope.in_range), scope.keys
        )

    def read_key(self, **key_values: int) -> DataFrame:
        """Look up rows by id, such as one player in one run. The ids must include the layout key."""
        key_df = self.spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(value) for name, value in key_values.items()}
        )
        df = self.read_folders(key_df.select(self.layout.folder()).first())
        for name, value in key_values.items():
            df = df.filter(F.col(name).eqNullSafe(value))
        return df

    def append(self, df: DataFrame, observation: Observation | None = None) -> None:
        """Append ``df``. As in ``replace`` and ``overwrite``, ``observation`` records the number of new rows."""
        self._append_as_placed(
            _observe_row_count(_mark_as_new(self.layout.gather(df)), observation)
        )

    def replace(
        self,
        keys: DataFrame | KeyScope,
        df: DataFrame,
        observation: Observation | None = None,
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``. Keys with no new rows are deleted.

        Only partitions with a matching row are rewritten. ``keys`` must yield the same rows on every evaluation.
        """
        self.recover()
        if not self._has_folders():
            self.append(df, observation)
            return
        scope = self.layout.locate(keys)
        new_rows = self._confined(df, scope.folders)
        [(affected_partitions,)] = (
            self.read_matching(scope).agg(F.collect_set(self.layout.folder())).collect()
        )
        if not affected_partitions:
            self.append(new_rows, observation)
            return
        self._admit(df.schema)
        retained_rows = not_matching(self.read_folders(affected_partitions), scope.keys)
        if self.layout.per_shot and scope.few:
            # Retained shots make up most of the data, so rewrite them without a shuffle.
            merged = retained_rows.unionByName(
                _mark_as_new(self.layout.gather(new_rows)), allowMissingColumns=True
            )
        else:
            merged = self.layout.gather(
                retained_rows.unionByName(
                    _mark_as_new(new_rows), allowMissingColumns=True
                )
            )
        self.rewrite(affected_partitions, _observe_row_count(merged, observation))

    def delete(self, keys: DataFrame | KeyScope) -> None:
        """Delete the rows that match ``keys``."""
        self.replace(keys, empty_dataframe(self.spark, self.declared))

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows that match on ``key_columns``."""
        df = materialize(df)
        self.replace(df.select(*key_columns), df)

    def overwrite(self, df: DataFrame, observation: Observation | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        if self._has_folders():
            self._admit(df.schema)
            self.rewrite(
                _list_partitions(self.spark, self.path),
                _observe_row_count(_mark_as_new(self.layout.gather(df)), observation),
            )
        else:
            self.append(df, observation)

    def rewrite(self, partitions: Collection[int], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, without repartitioning. Rows for other partitions are appended.

        Spark's overwrite deletes old files before the new ones are in place. The data is therefore staged
        first and kept until the commit finishes, so an interruption at any point causes no data loss.
        """
        with files.working_folder(
            self.spark, self._copies, seal=_COMPLETE
        ) as staging_dir:
            self._writer(df).option("maxRecordsPerFile", 0).parquet(
                f"{staging_dir}/rows"
            )
            files.write_bytes(
                self.spark,
                f"{staging_dir}/replaced",
                " ".join(map(str, partitions)).encode(),
            )
            files.touch(self.spark, f"{staging_dir}/{_COMPLETE}")
            self._exchange(staging_dir)

    def data_files(self) -> DataFrame:
        """List each data file's partition and ``length`` without opening the files."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return listing.select(
            F.regexp_extract("path", _PARTITION_PATH_PATTERN, 1)
            .cast("int")
            .alias(PARTITION_COLUMN),
            "length",
        )

    def recover(self) -> None:
        """Complete any failed or interrupted commit from its staged data. Only the writer may call this."""
        for staging_dir in self._unfinished_copies():
            self._exchange(staging_dir, again=True)
            files.touch(self.spark, f"{staging_dir}/{_RECOVERED}")

    def _unfinished_copies(self) -> list[str]:
        staging_dirs = (
            f"{self._copies}/{name}"
            for name in files.list_names(self.spark, self._copies)
        )
        return [
            staging_dir
            for staging_dir in staging_dirs
            if files.list_names(self.spark, staging_dir, "_*") == [_COMPLETE]
        ]

    def _exchange(self, staging_dir: str, again: bool = False) -> None:
        """Commit staged data to the table. On a retry (``again``), skip rows that were already appended."""
        staged_table = Table(
            self.spark, f"{staging_dir}/rows", self.schema(), self.layout
        )
        staged_partitions = _list_partitions(self.spark, staged_table.path)
        replaced_partitions = set(
            map(int, files.read_bytes(self.spark, f"{staging_dir}/replaced").split())
        )
        if overwrite_partitions := staged_partitions & replaced_partitions:
            writer = self._writer(staged_table.read_folders(overwrite_partitions)).mode(
                "overwrite"
            )
            writer.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=0
            ).parquet(self.path)
        for partition in replaced_partitions - staged_partitions:
            empty_dataframe(self.spark, self.declared).write.mode("overwrite").parquet(
                f"{self.path}/{PARTITION_COLUMN}={partition}"
            )
        if append_partitions := staged_partitions - replaced_partitions:
            new_rows = staged_table.read_folders(append_partitions)
            if again:
                existing_partitions = append_partitions & _list_partitions(
                    self.spark, self.path
                )
                new_rows = new_rows.exceptAll(
                    self._read(
                        [
                            f"{self.path}/{PARTITION_COLUMN}={partition}"
                            for partition in existing_partitions
                        ]
                    )
                )
            self._writer(new_rows).mode("append").parquet(self.path)

    def _has_folders(self) -> bool:
        return files.has_glob_match(self.spark, self.path, f"{PARTITION_COLUMN}=*")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self._unfinished_copies():
            raise InterruptedWriteError(
                f"A write to {self.path} has not finished. If it died, run its job again."
            )
        return self._read(paths)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        table_schema = self.schema()
        if not paths:
            return empty_dataframe(self.spark, table_schema)
        reader = self.spark.read.schema(
            schema(table_schema, **{PARTITION_COLUMN: INT})
        ).option("basePath", self.path)
        with bundled_listing(self.spark):
            return reader.parquet(*paths).drop(PARTITION_COLUMN)

    def _admit(self, incoming_schema: StructType) -> None:
        """Reject type changes. Record new columns in a schema-only file, so readers need not merge all footers."""
        existing_types = {
            field.name.lower(): field.dataType.simpleString() for field in self.schema()
        }
        for field in incoming_schema:
            old_type = existing_types.get(field.name.lower())
            new_type = field.dataType.simpleString()
            if old_type not in (None, new_type):
                raise SchemaConflictError(
                    f"Column {field.name} of {self.path} is {old_type} and cannot become {new_type}."
                )
        new_fields = [
            field
            for field in incoming_schema
            if field.name.lower() not in existing_types
        ]
        if new_fields:
            empty_dataframe(self.spark, StructType(new_fields)).write.mode(
                "append"
            ).parquet(self._added_columns)

    def _confined(self, df: DataFrame, partitions: list[int]) -> DataFrame:
        """Add a check that fails the write on any row outside ``partitions``, which a retry would duplicate."""
        in_scope = F.expr(
            f"{PARTITION_COLUMN} IN ({', '.join(map(str, partitions)) or 'NULL'})"
        )
        # Check in a column expression: a filter could be pushed down and fail on rows that are dropped anyway.
        column_name = self.layout.order[0]
        checked_column = F.when(in_scope, F.col(column_name)).otherwise(
            F.raise_error("A row lies outside the keys to replace.")
        )
        return (
            df.withColumn(PARTITION_COLUMN, self.layout.folder())
            .withColumn(column_name, checked_column)
            .drop(PARTITION_COLUMN)
        )

    def _append_as_placed(self, df: DataFrame) -> None:
        self.recover()
        self._admit(df.schema)
        self._writer(df).mode("append").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self.layout.in_file_order(df).write.partitionBy(PARTITION_COLUMN)


class BatchLog(Table):
    """A table whose rows are tagged with the id of the batch that wrote them.

    A batch's rows must be distinct, and identical across retries. A retry then only appends
    duplicates, which are removed on read, so writing a batch never rewrites existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType,
        layout: Layout,
    ):
        super().__init__(
            spark, path, schema(declared_schema, **{BATCH_ID_COLUMN: LONG}), layout
        )

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows of one batch without a shuffle."""
        self._append_as_placed(
            df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))
        )

    def entries(self) -> DataFrame:
        """Return the rows of all batches, deduplicated within each batch."""
        return self.read().distinct().drop(BATCH_ID_COLUMN)

    def entries_before(self, batch_id: int, keys: DataFrame | KeyScope) -> DataFrame:
        """Return the entries matching ``keys`` from batches before ``batch_id``."""
        if not self.exists():
            return self.entries()
        return (
            self.read_matching(keys)
            .filter(F.col(BATCH_ID_COLUMN) < batch_id)
            .distinct()
            .drop(BATCH_ID_COLUMN)
        )


def _list_partitions(spark: SparkSession, path: str) -> set[int]:
    return {
        int(name.partition("=")[2])
        for name in files.list_names(spark, path, f"{PARTITION_COLUMN}=*")
    }


def _mark_as_new(df: DataFrame) -> DataFrame:
    return df.withColumn(_IS_NEW_COLUMN, F.lit(True))


def _observe_row_count(df: DataFrame, observation: Observation | None) -> DataFrame:
    """Observe the new row count. Apply after the last shuffle, so sampling and stage retries cannot double-count."""
    return (
        df.observe(observation, F.count(_IS_NEW_COLUMN).alias("rows"))
        if observation
        else df
    ).drop(_IS_NEW_COLUMN)
