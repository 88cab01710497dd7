"""Streaming sources that can be replayed by range, in arrival order.

A row's *position* is the pair (arrival time in microseconds, id). A source streams only the
positions of new rows, each with the *origin* (such as a file) that contains the row. That is
enough to split a backlog into batches before any payload is read.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tapelens.sources.inputs import stream_parquet


@dataclass(frozen=True)
class SourceRange:
    """An inclusive range of positions; ``origins`` maps each origin to its min and max id."""

    first: tuple[int, int]
    last: tuple[int, int]
    origins: Mapping[str, tuple[int, int]]

    def holds(self, id_col: str, time_col: str | None) -> str:
        """Return a SQL filter for rows in the range, in a form that allows predicate pushdown."""
        (first_time, first_id), (last_time, last_id) = self.first, self.last
        if time_col is None:
            return f"{id_col} >= {first_id} AND {id_col} <= {last_id}"
        start, end = (
            f"timestamp_micros({micros})" for micros in (first_time, last_time)
        )
        return f"""({time_col} > {start} OR {time_col} = {start} AND {id_col} >= {first_id})
            AND ({time_col} < {end} OR {time_col} = {end} AND {id_col} <= {last_id})"""


class OrderedSource(Protocol):
    """A source with unique, non-null ids and non-null arrival times."""

    def places(self, spark: SparkSession) -> DataFrame:
        """Return a stream of each row's ``time``, ``id`` and ``origin``."""

    def fetch(self, spark: SparkSession, source_range: SourceRange) -> DataFrame:
        """Read the full rows in ``source_range``."""


@dataclass(frozen=True)
class OrderedFiles:
    """An ordered source of Parquet files, which may have arbitrary, overlapping ranges.

    Without ``time_col``, rows are ordered by id alone.
    """

    path: str
    schema: str
    id_col: str
    time_col: str | None = None

    def places(self, spark: SparkSession) -> DataFrame:
        time_expr = f"unix_micros({self.time_col})" if self.time_col else "0L"
        return stream_parquet(spark, self.path, self.schema).selectExpr(
            f"{time_expr} AS time",
            f"{self.id_col} AS id",
            "_metadata.file_path AS origin",
        )

    def fetch(self, spark: SparkSession, source_range: SourceRange) -> DataFrame:
        # Origins are URIs, but Spark treats paths as globs, so decode and escape them.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
            for uri in source_range.origins
        ]
        df = spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)
        return df.filter(source_range.holds(self.id_col, self.time_col))
