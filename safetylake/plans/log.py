"""An append-only log of small entries that stays quick to read however often it is written.

Every write adds one file to the latest generation of the log. When a generation holds
``FILES`` files, the entries that still count are written as the first file of the next one.
Readers open the files of the latest generation only. Nothing is ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from ..sources.tables import read_existing

FILES = 32


class AppendLog:
    """Entries of one ``schema`` under ``path``; ``still_valid`` drops those that later ones replace.

    Readers must tolerate an entry that occurs twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 still_valid: Callable[[list[Row]], list[Row]] = list):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.still_valid = still_valid

    def _latest(self) -> tuple[int, int]:
        """(number, files) of the latest generation; (0, 0) before the first write."""
        files = read_existing(lambda: self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                              .option("pathGlobFilter", "*.parquet").load(self.path))
        paths = [] if files is None else files.inputFiles()  # listed, not read
        numbers = [int(re.search(r"/generation=(\d+)/[^/]*$", unquote(path))[1]) for path in paths]
        return (max(numbers), numbers.count(max(numbers))) if numbers else (0, 0)

    def _entries(self, generation: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/generation={generation}")

    def _add(self, generation: int, entries: list) -> None:
        (self.spark.createDataFrame(entries, self.schema).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/generation={generation}"))

    def read(self) -> DataFrame | None:
        """The entries, or None when nothing was ever written."""
        generation, files = self._latest()
        return self._entries(generation) if files else None

    def append(self, entries: list) -> None:
        """Add ``entries``; safe beside other writers.

        Another writer may begin a new generation meanwhile. It looks for entries that arrived
        while it did so, and those that arrive later are added again here.
        """
        generation, files = self._latest()
        if files >= FILES:
            old = self._entries(generation).collect()
            self._add(generation + 1, self.still_valid(old))
            late = [e for e in self._entries(generation).collect() if e not in old]
            generation, entries = generation + 1, [*late, *entries]
        self._add(generation, entries)
        latest = self._latest()[0]
        if latest > generation:
            self._add(latest, entries)
