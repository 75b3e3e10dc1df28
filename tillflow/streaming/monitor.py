"""Base classes for streaming jobs that consume the topic and incrementally update a result."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.scratch import create_scratch_folder
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import stream_table
from tillflow.streaming.runner import start_batches


class Monitor(ABC):
    """A streaming job that stores its checkpoint, state and result under `folder`.

    A new instance using the same directory resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)
        self.progress = f"{self.folder}/progress"

    @abstractmethod
    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` or, if it is None, process the available messages and stop."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available messages and return the result."""
        self.start(messages).awaitTermination()
        return self.result()

    def replay(self, data_dir: str) -> DataFrame:
        """Stream the messages stored in `data_dir` and return the result."""
        return self.catch_up(stream_table(self.spark, data_dir, "card_messages"))

    def _table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that retains one load ID, as only the last micro-batch can be replayed."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, loads_kept=1
        )


class MergingMonitor(Monitor):
    """A monitor that merges each micro-batch into stored tables."""

    @abstractmethod
    def merge(self, messages: DataFrame, load: str) -> None:
        """Merge one micro-batch. Must be idempotent for a given `load` ID."""

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_batches(messages, self.merge, self.progress, interval)
