"""The transaction topic, backed by Kafka or by a Parquet directory when no broker is available.

Both backends accept (msg_key, msg_value) rows and expose a stream matching `MESSAGE_SCHEMA`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tillflow.filesystem import Location
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.schemas import MESSAGE_SCHEMA
from tillflow.scratch import materialize, write_with_metrics
from tillflow.session import prepare_session
from tillflow.sources.landing import (
    UNLIMITED_FILE_AGE_OPTIONS,
    BATCH_LIMIT_OPTIONS,
    append_once,
)

logger = logging.getLogger(__name__)

_KAFKA_SCHEME = "kafka://"

SEND_ATTEMPTS = 3
SEND_ERRORS = (OSError, Py4JJavaError, PySparkException)

# Kafka producer settings: small compressed batches, leader-only acks, three retries.
PRODUCER_SETTINGS = {
    "compression.type": "snappy",
    "linger.ms": "10",
    "batch.size": "16384",
    "acks": "1",
    "enable.idempotence": "false",
    "retries": str(SEND_ATTEMPTS),
    "retry.backoff.ms": "100",
    "request.timeout.ms": "30000",
    "max.request.size": "1048576",
}
# Upper bound on Kafka's framing overhead for a request containing a single record.
_KAFKA_FRAMING_BYTES = 96


@dataclass(frozen=True)
class SendResult:
    """The result of one send attempt. Rejected messages carry the reason in `refusal`.

    `uncertain` means a non-atomic write failed, so some rejected messages may have been delivered.
    """

    accepted: DataFrame
    refused: DataFrame
    n_accepted: int
    n_refused: int
    uncertain: bool = False


def _send_messages(
    messages: DataFrame,
    refusal: Column | None,
    write_fn: Callable[[DataFrame], None],
    atomic: bool,
) -> SendResult:
    """Write messages with a null `refusal`, counting accepted and rejected rows in the same pass.

    If a `refusal` expression is given, its results are materialized first. Sending, retrying and
    reporting then reuse them, so each message is computed and validated only once.
    """
    is_accepted = col("refusal").isNull()
    count_exprs = {"n_accepted": count_if(is_accepted), "n_refused": count("refusal")}
    validated = with_pushdown_barrier(messages, refusal=lit(refusal).cast("string"))
    try:
        if refusal is not None:
            validated = materialize(validated)
        counts = write_with_metrics(
            validated, lambda df: write_fn(df.where(is_accepted)), **count_exprs
        )
    except SEND_ERRORS as error:
        logger.exception("the topic could not be written")
        failed = messages.withColumn("refusal", lit(type(error).__name__))
        return SendResult(
            validated.limit(0), failed, 0, failed.count(), uncertain=not atomic
        )
    rejected = (
        validated.where(~is_accepted) if counts["n_refused"] else validated.limit(0)
    )
    return SendResult(validated.where(is_accepted), rejected, **counts)


class Topic(Protocol):
    """Interface for producing messages to a topic and consuming them as a stream."""

    def send(self, messages: DataFrame) -> SendResult:
        """Attempt to send each message once. A rejected message does not block the others."""

    def subscribe(
        self, spark: SparkSession, progress: str, skip_backlog: bool
    ) -> DataFrame:
        """Return the message stream for the consumer whose checkpoint directory is `progress`.

        `skip_backlog` applies only the first time that consumer starts.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `settings` are passed to the client."""

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict)
    max_messages_per_batch: int = 200_000_000

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **defaults, **self.settings}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def send(self, messages: DataFrame) -> SendResult:
        """Send messages, rejecting oversized ones so the connector does not fail the whole task."""
        max_bytes = int({**PRODUCER_SETTINGS, **self.settings}["max.request.size"])
        size = (
            octet_length("msg_key") + octet_length("msg_value") + _KAFKA_FRAMING_BYTES
        )
        return _send_messages(
            messages, when(size > max_bytes, "too large"), self.write, atomic=False
        )

    def write(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        writer = records.write.format("kafka")
        writer.options(**self._options(PRODUCER_SETTINGS), topic=self.name).save()

    def subscribe(
        self, spark: SparkSession, progress: str, skip_backlog: bool
    ) -> DataFrame:
        source = prepare_session(spark).readStream.format("kafka")
        reader = source.options(
            **self._options({}),
            subscribe=self.name,
            startingOffsets="latest" if skip_backlog else "earliest",
            maxOffsetsPerTrigger=self.max_messages_per_batch,
            # Card numbers have low cardinality, which skews partitions; split the large ones.
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        return reader.load().select(
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for one producer at a time. Offsets increase but have gaps."""

    path: str
    partitions: int = 3

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages sent so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def refusal(self) -> Column | None:
        """Return the next send's rejection reason column (null to accept); None by default."""
        return None

    def send(self, messages: DataFrame) -> SendResult:
        return _send_messages(messages, self.refusal(), self.write, atomic=True)

    def write(self, messages: DataFrame) -> None:
        first_offset = self._next_offset(messages.sparkSession)
        records = messages.select(
            pmod(xxhash64("msg_key"), lit(self.partitions)).alias("partition_no"),
            (monotonically_increasing_id() + first_offset).alias("msg_offset"),
            current_timestamp().alias("sent_at"),
            col("msg_key").cast("binary"),
            col("msg_value").cast("binary"),
        )
        append_once(records, self.path, f"sent-{uuid.uuid4().hex}")

    def subscribe(
        self, spark: SparkSession, progress: str, skip_backlog: bool
    ) -> DataFrame:
        start_file = Location(spark, progress) / "topic-start"
        if not start_file.exists():
            start_file.create_text(
                str(self._newest_file_time(spark) if skip_backlog else -1)
            )
        start_time = timestamp_micros(lit(int(start_file.read_text())))
        reader = prepare_session(spark).readStream.schema(MESSAGE_SCHEMA)
        reader = reader.options(**UNLIMITED_FILE_AGE_OPTIONS, **BATCH_LIMIT_OPTIONS)
        messages = reader.parquet(self.path, recursiveFileLookup=True)
        return messages.where(col("_metadata.file_modification_time") > start_time)

    def _next_offset(self, spark: SparkSession) -> int:
        if not Location(spark, self.path).exists():
            return 0
        return self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0

    def _newest_file_time(self, spark: SparkSession) -> int:
        files = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return files.agg(F.max(unix_micros("modificationTime"))).first()[0] or -1


def resolve_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://servers/name`, or a `FolderTopic` for a directory."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {address}")
    return KafkaTopic(servers, name)
