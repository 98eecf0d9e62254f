"""Resolve CLI options to tables, topics and streaming settings."""

from __future__ import annotations

import os
from argparse import Namespace
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.jobs.totals import Totals
from tagtide.jobs.workspace import Workspace
from tagtide.sources.datasets import Dataset
from tagtide.sources.topics import (
    COUNT_TOPIC,
    SUMMARY_TOPIC,
    TWEET_TOPIC,
    FolderTopic,
    Topic,
)
from tagtide.streaming.archive import start_early_tweets
from tagtide.streaming.runtime import Output, StreamSettings
from tagtide.tables import layouts
from tagtide.tables.jdbc import Database

PASSWORD_ENV_VAR = "TAGTIDE_DB_PASSWORD"


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for a single command invocation."""

    spark: SparkSession
    options: Namespace

    @property
    def database(self) -> Database | None:
        """The JDBC database for the result tables, if configured."""
        url = self.options.jdbc_url
        user = self.options.jdbc_user
        return (
            Database(self.spark, url, user, os.environ.get(PASSWORD_ENV_VAR))
            if url
            else None
        )

    @property
    def work(self) -> Workspace:
        """The workspace of the target deployment."""
        options = self.options
        kafka_options = dict(options.kafka_option)
        return Workspace(
            self.spark, options.workspace, options.kafka, self.database, kafka_options
        )

    @property
    def data(self) -> Dataset:
        """The dataset to read or write."""
        return Dataset(self.spark, self.options.data)

    @property
    def source(self) -> Topic:
        """The tweet topic, or a file-based record dump if one is specified."""
        if self.options.source:
            return FolderTopic(self.spark, self.options.source, TWEET_TOPIC)
        return self.work.topic(TWEET_TOPIC)

    @property
    def counts(self) -> Output:
        """The count table and its topic."""
        key = self.options.count_key or (
            "both" if self.options.per_minute else "window"
        )
        return self.work.output(
            layouts.COUNT_TABLE, layouts.COUNT_LAYOUTS[key], COUNT_TOPIC
        )

    @property
    def summaries(self) -> Output:
        """The summary table and its topic."""
        return self.work.output(
            layouts.SUMMARY_TABLE, layouts.WINDOW_SUMMARIES, SUMMARY_TOPIC
        )

    @property
    def totals(self) -> Totals:
        """Both result tables, for jobs that increment or decrement their totals."""
        if self.options.per_minute:
            raise ValueError(
                "tables that hold each minute's own figures have no totals to change"
            )
        return self.work.totals()

    def keep_early_tweets(self) -> list[StreamingQuery]:
        """Start a query that saves the tweets excluded by `--max-earliness`, if it is set."""
        if self.options.max_earliness is None:
            return []
        name = f"early_tweets/{self.options.command.__name__}"
        return [
            start_early_tweets(
                self.source.stream(), self.work.path(name), self.settings(name)
            )
        ]

    def settings(self, job_name: str) -> StreamSettings:
        """Build the settings for the named streaming job."""
        return StreamSettings(
            self.work.checkpoint(job_name),
            self.options.trigger,
            self.options.drain,
            self.options.max_lateness,
            self.options.max_earliness,
        )
