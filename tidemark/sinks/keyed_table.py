"""A keyed table in a folder, which every merge continues from where the last one ended."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_MERGES = "place long, run string, version string, whole boolean, last_seq long"
_SOURCES = "version string, file string"

#: Merges after which the changed rows are put together with the table again.
COMPACT_AFTER = 24


class KeyedTable:
    """The latest row of each key under ``path``, deleted keys included.

    A merge writes only the keys that it changes, and reading takes each key's latest row; now and then the
    table is written whole again.  What is written counts once it is entered in a small log: what a failed
    merge wrote is never entered and never read, so the merge can simply be run again.  Deleted keys stay
    with the position of their delete, so that an older change cannot revive them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], fields: Sequence[str], compact_after: int = COMPACT_AFTER):
        self.spark, self.path, self.keys, self.fields, self.compact_after = spark, path, list(keys), list(fields), compact_after

    def _read(self, name: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _merges(self) -> DataFrame | None:
        return self._read("merges", _MERGES)

    def _versions(self, before: str | None = None) -> list[Row]:
        """The log's last entry of a whole table and those after it: at most ``compact_after`` and one."""
        merges = self._merges()
        if merges is None:
            return []
        last_whole = F.max(F.when(F.col("whole"), F.col("place")))
        own, whole = merges.agg(F.min(F.when(F.col("run") == F.lit(before), F.col("place"))), last_whole).first()
        if own is not None:
            merges = merges.where(F.col("place") < own)
            whole = merges.agg(last_whole).first()[0]
        return merges.where(F.col("place") >= whole).orderBy("place").collect()

    def last_seq(self) -> int | None:
        """The largest position merged so far."""
        merges = self._merges()
        return None if merges is None else merges.agg(F.max("last_seq")).first()[0]

    def _latest(self, rows: DataFrame) -> DataFrame:
        row = F.struct(*self.fields, "last_seq", "removed")
        return rows.groupBy(*self.keys).agg(F.max_by(row, "last_seq").alias("_row")).select(*self.keys, "_row.*")

    def rows(self, before: str | None = None) -> DataFrame | None:
        """Keys, fields, ``last_seq`` and ``removed``; None before the first merge.

        With ``before``, as they stood when the merge of that name began, or as they are if there is none yet.
        """
        versions = [f"{self.path}/{v['version']}" for v in self._versions(before)]
        if not versions:
            return None
        rows = self.spark.read.parquet(*versions)
        return rows if len(versions) == 1 else self._latest(rows)

    def live(self) -> DataFrame:
        """The table itself: keys, fields and ``last_seq`` of every key that isn't deleted."""
        return self.rows().where(~F.col("removed")).select(*self.keys, *self.fields, "last_seq")

    def has_run(self, run: str) -> bool:
        merges = self._merges()
        return merges is not None and not merges.where(F.col("run") == run).isEmpty()

    def last_run(self) -> str | None:
        """The largest name of a merge, for runs named so that later ones sort last, such as dates."""
        merges = self._merges()
        return None if merges is None else merges.agg(F.max("run")).first()[0]

    def unread(self, files: Sequence[str]) -> list[str]:
        """Those of the files that no merge has named as its source."""
        sources, merges = self._read("sources", _SOURCES), self._merges()
        if sources is None or merges is None:
            return list(files)
        listed = self.spark.createDataFrame([(f,) for f in files], "file string")
        return [r.file for r in listed.join(sources.join(merges, "version", "left_semi"), "file", "left_anti").collect()]

    def _enter(self, place: int, run: str | None, version: str, whole: bool) -> None:
        top = self.spark.read.parquet(f"{self.path}/{version}").agg(F.max("last_seq")).first()[0]
        self.spark.createDataFrame([(place, run, version, whole, top)], _MERGES).coalesce(1).write.mode("append").parquet(f"{self.path}/merges")

    def merge(self, changes: DataFrame, run: str | None = None, files: Sequence[str] = ()) -> None:
        """Apply changes (keys, fields, ``seq``, ``removed``): per key the largest ``seq`` wins, whichever merge it comes in.

        A merge may be entered in the log under the name ``run``, which :meth:`has_run` then finds, and with
        the ``files`` that it read, which :meth:`unread` then leaves out.
        """
        stored = self._versions()
        version = f"version-{uuid.uuid4().hex[:12]}"
        new = changes.select(*self.keys, *[F.when(~F.col("removed"), F.col(c)).alias(c) for c in self.fields],
                             F.col("seq").alias("last_seq"), "removed")
        self._latest(new).write.parquet(f"{self.path}/{version}")
        if files:
            self.spark.createDataFrame([(version, f) for f in files], _SOURCES).write.mode("append").parquet(f"{self.path}/sources")
        self._enter(1 + (stored[-1]["place"] if stored else 0), run, version, not stored)
        if len(stored) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the table whole, so that reading it merges nothing; its rows stay the same."""
        version = f"version-{uuid.uuid4().hex[:12]}"
        place = 1 + self._versions()[-1]["place"]
        self.rows().write.parquet(f"{self.path}/{version}")
        self._enter(place, None, version, True)
