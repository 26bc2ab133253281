"""The message topic between the producer and its consumers, backed by Kafka or by files."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backboard import files, schemas
from backboard.clock import resolve_utc_now
from backboard.operators.messages import OutgoingEvents, encode_events
from backboard.session import empty_dataframe
from backboard.sources.changes import HighWaterMark

# Kafka offsets are per partition. Multiplying them by this leaves room to encode the partition number.
MAX_KAFKA_PARTITIONS = 65_536

# Cap the micro-batch size, so that progress is checkpointed while processing a backlog.
FOLDER_BATCH_LIMIT = {"maxBytesPerTrigger": 100 << 30}
KAFKA_BATCH_LIMIT = {"maxOffsetsPerTrigger": 1_000_000_000}

# By default, Spark silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = {"maxFileAge": "3650000d"}

# Chunk size: the number of consecutive messages of a run that one task sends to Kafka.
MESSAGES_PER_STRETCH = 1_000_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Stream a single Parquet file or a directory, which need not exist yet. Files of any age are included."""
    parent, separator, name = (
        files.escape_glob(str(path)).replace(",", r"\,").rstrip("/").rpartition("/")
    )
    reader = (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE)
        .options(**(options or {}))
    )
    # Spark requires an existing directory unless the path is a glob, so use a glob that matches only this path.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class Topic(ABC):
    """An ordered log of keyed text messages."""

    spark: SparkSession

    @abstractmethod
    def subscribe(self) -> DataFrame:
        """Return a stream with the ``schemas.MESSAGES`` schema, starting from the earliest offset."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def send(self, messages: DataFrame) -> None:
        """Send rows with ``msg_offset``, ``msg_key``, ``msg_value`` and ``seq`` (sequence number within the run)."""

    def reserve(self, count: int) -> int:
        """Reserve ``count`` offsets and return the preceding offset, or 0 if the broker assigns offsets."""
        return 0

    def publish(self, outgoing: OutgoingEvents, now: datetime | None = None) -> None:
        """Publish runs, timestamped at send time. All shots are written before any end-of-run marker."""
        offset = F.col("position") + self.reserve(outgoing.count)
        for events in (outgoing.shots, outgoing.markers):
            self.send(
                encode_events(events, resolve_utc_now(now)).withColumn(
                    "msg_offset", offset
                )
            )


class FolderTopic(Topic):
    """A single-producer topic backed by Parquet. ``options`` such as ``maxBytesPerTrigger`` set the batch size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str | int] | None = None,
    ):
        if not path:
            raise ValueError("A folder topic needs a location.")
        self.spark = spark
        self.path = str(path)
        self.options = dict(options or {})
        # maxBytesPerTrigger and maxFilesPerTrigger are mutually exclusive in Spark.
        if "maxfilespertrigger" not in map(str.lower, self.options):
            self.options = FOLDER_BATCH_LIMIT | self.options

    def subscribe(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, schemas.MESSAGES, self.options)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, schemas.MESSAGES)
        return self.spark.read.schema(schemas.MESSAGES).parquet(
            files.escape_glob(self.path)
        )

    def send(self, messages: DataFrame) -> None:
        timestamped = messages.withColumn("received_at", F.current_timestamp())
        timestamped.select(*schemas.MESSAGES.names).write.mode("append").parquet(
            self.path
        )

    def reserve(self, count: int) -> int:
        high_water_mark = HighWaterMark(self.spark, f"{self.path}/_reserved")
        last_offset = (
            high_water_mark.position()
            or self.read().agg(F.greatest(F.max("msg_offset"), F.lit(0))).first()[0]
        )
        high_water_mark.move_to(last_offset + count)
        return last_offset


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it.

    A run is delivered in play order, with its marker last. Runs with more than ``MESSAGES_PER_STRETCH``
    shots are sent in chunks by multiple tasks and may interleave; the ``seq`` header gives the order.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str | int] | None = None,
    ):
        if not bootstrap_servers or not name:
            raise ValueError("A Kafka topic needs bootstrap servers and a name.")
        self.spark, self.name = spark, name
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "startingOffsets": "earliest",
            **(options or {}),
        }

    def subscribe(self) -> DataFrame:
        options = {**KAFKA_BATCH_LIMIT, **self.options}
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", subscribe=self.name, **options)
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", subscribe=self.name, **self.options)
        )

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", topic=self.name, **self.options
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_offset`` is unique and preserves order per partition, hence per run."""
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.try_validate_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with each chunk of a run sorted within a single task."""
    chunk_id = F.expr(f"(seq - 1) div {MESSAGES_PER_STRETCH}")
    ordered = messages.repartition("msg_key", chunk_id).sortWithinPartitions(
        "msg_offset"
    )
    seq_header = F.struct(
        F.lit("seq").alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return ordered.select(
        F.expr("msg_key AS key"),
        F.expr("msg_value AS value"),
        F.array(seq_header).alias("headers"),
    )
