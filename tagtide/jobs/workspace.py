"""Table, topic and checkpoint locations for a deployment or a single run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tagtide.folders import WriteOnceFolder
from tagtide.jobs.totals import Totals
from tagtide.scratch import new_work_dir
from tagtide.sources.topics import (
    COUNT_TOPIC,
    SUMMARY_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tagtide.streaming.runtime import Output, StreamSettings
from tagtide.tables.jdbc import Database, JdbcTable
from tagtide.tables.layouts import (
    COUNT_TABLE,
    SUMMARY_TABLE,
    WINDOW_COUNTS,
    WINDOW_SUMMARIES,
    Layout,
)
from tagtide.tables.parquet import ParquetTable

# Without a limit, a new stream would read the entire Kafka backlog in its first micro-batch.
MAX_RECORDS_PER_TRIGGER = 100_000_000


@dataclass(frozen=True)
class Workspace:
    """Stores all data under `root`, except where Kafka or a database is configured."""

    spark: SparkSession
    root: str
    kafka_servers: str | None = None
    database: Database | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty workspace in the cluster's shared folder."""
        return cls(spark, new_work_dir(spark, label))

    def path(self, name: str) -> str:
        """Return the path of `name` under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str, layout: Layout) -> ParquetTable:
        """Return a keyed Parquet table in the workspace."""
        return ParquetTable(self.spark, self.path(f"tables/{name}"), layout)

    def topic(self, name: str) -> Topic:
        """Return a Kafka topic, or a folder-backed topic if no brokers are configured."""
        if self.kafka_servers:
            limit = MAX_RECORDS_PER_TRIGGER
            options = self.kafka_options
            return KafkaTopic(
                self.spark, self.kafka_servers, name, limit, options=options
            )
        folder = WriteOnceFolder(self.spark, self.path(f"topics/{name}"))
        folder.create()
        return FolderTopic(self.spark, folder.path, name)

    def output(self, table_name: str, layout: Layout, topic_name: str) -> Output:
        """Return a result table (JDBC if configured, else Parquet) and its update topic."""
        if self.database:
            table = JdbcTable(
                self.database, table_name, layout, self.path(f"set_aside/{table_name}")
            )
        else:
            table = self.table(table_name, layout)
        return Output(
            table, self.topic(topic_name), self.path(f"journals/{table_name}")
        )

    def totals(self) -> Totals:
        """Return the main streaming job's count and summary tables, with their topics."""
        counts = self.output(COUNT_TABLE, WINDOW_COUNTS, COUNT_TOPIC)
        summaries = self.output(SUMMARY_TABLE, WINDOW_SUMMARIES, SUMMARY_TOPIC)
        return Totals(self.spark, counts, summaries)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path(f"checkpoints/{job_name}")

    def draining(self, job_name: str = "stream") -> StreamSettings:
        """Return settings that make a streaming job process all available records and stop."""
        return StreamSettings(self.checkpoint(job_name), drain=True)
