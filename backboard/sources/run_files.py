"""Write text files partitioned by run and date. Most runs are small, so per-file overhead dominates."""

import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from backboard import files
from backboard.operators.joins import skew_safe_join
from backboard.schemas import RUN_KEY
from backboard.session import get_shuffle_partitions

# Runs with more lines than this are split across multiple tasks.
MAX_LINES_IN_ONE_TASK = 100_000

_PARTITION_COLUMNS = (*RUN_KEY, "date")

# Spark's directory name for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_run_files(lines: DataFrame, path: str, file_prefix: str) -> None:
    """Write ``line_text`` under ``path/game_id=/run_id=/date=``, to new files named with ``file_prefix``.

    Each directory gets one file regardless of the input partitioning; only very large runs get more.
    """
    spark = lines.sparkSession
    large_runs = (
        lines.groupBy(*RUN_KEY).count().filter(F.col("count") > MAX_LINES_IN_ONE_TASK)
    )
    salt = F.when(F.col("count").isNotNull(), F.spark_partition_id())
    repartitioned = skew_safe_join(
        lines, F.broadcast(large_runs), RUN_KEY, "left"
    ).repartition(get_shuffle_partitions(spark), *RUN_KEY, salt)
    if root := files.mounted_path(spark, path):
        _write_to_mounted_fs(repartitioned, root, file_prefix)
    else:
        writer = (
            repartitioned.select(*_PARTITION_COLUMNS, "line_text")
            .write.mode("append")
            .partitionBy(*_PARTITION_COLUMNS)
        )
        writer.option("mapreduce.output.basename", file_prefix).text(path)


def _write_to_mounted_fs(lines: DataFrame, root: str, file_prefix: str) -> None:
    """Write files directly from each task to a mounted file system.

    Spark's own writer would spawn a ``chmod`` process per directory and file, unless Hadoop's native
    library is installed, and then rename them sequentially. Here each file stays hidden until it is
    complete. File names are based on the Spark partition id, so task retries create no duplicates.
    """
    write_id = uuid.uuid4().hex

    def write_partition(rows: Iterator[Row]) -> None:
        task_context = TaskContext.get()
        file_name = f"{file_prefix}-{task_context.partitionId():05d}-{write_id}.txt"
        for partition_dir, partition_rows in groupby(rows, itemgetter(0)):
            os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
            temp_path = (
                f"{root}/{partition_dir}/.{file_name}.{task_context.taskAttemptId()}"
            )
            with open(temp_path, "xb") as file:
                file.writelines(line + b"\n" for _, line in partition_rows)
            os.replace(temp_path, f"{root}/{partition_dir}/{file_name}")

    path_segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(_HIVE_DEFAULT_PARTITION)),
        )
        for name in _PARTITION_COLUMNS
    )
    content = F.coalesce("line_text", F.lit("")).cast("binary")
    os.makedirs(root, exist_ok=True)
    lines.sortWithinPartitions(*_PARTITION_COLUMNS).select(
        F.concat_ws("/", *path_segments), content
    ).foreachPartition(write_partition)
