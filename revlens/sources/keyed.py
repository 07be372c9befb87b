"""Tables that are brought up to date key by key, without rewriting what a change leaves alone.

The rows lie in buckets by a hash of their key.  An update writes only the
buckets it touches, as a new version, and then names them in the commit list,
all in one file.  It counts from that moment: stopped before, it changes
nothing, and the next run overwrites its files under the same version number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.tables import read_or_empty

COMMIT_SCHEMA = "version long, bucket int, filled boolean"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table of ``schema`` below ``path``, updated by its ``key`` column (which may hold NULL)."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)

    def version(self) -> int:
        """The newest version, or -1 for a table that was never updated."""
        newest = self._commits().agg(F.max("version")).first()[0]
        return -1 if newest is None else newest

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of the given ones."""
        commits = self._commits() if buckets is None else self._commits().filter(F.col("bucket").isin(buckets))
        newest = commits.groupBy("bucket").agg(F.max(F.struct("version", "filled")).alias("at")).filter("at.filled").collect()
        if not newest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/version={row['at'].version}/bucket={row.bucket}" for row in newest])

    def update(self, version: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Commit ``merge(current rows, changes)`` for the buckets that hold a key of ``changes``.

        A version that is already committed is left as it is, so replaying an
        update changes nothing.  ``changes`` is read twice and should be stored.
        """
        if version <= self.version():
            return
        touched = [row.bucket for row in changes.select(self._bucket().alias("bucket")).distinct().collect()]
        if not touched:
            return
        target = f"{self.path}/version={version}"
        rows = merge(self.read(touched), changes).withColumn("bucket", self._bucket())
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        schema = T.StructType([*rows.drop("bucket").schema.fields, T.StructField("bucket", T.IntegerType())])
        filled = {row.bucket for row in self.spark.read.schema(schema).parquet(target).select("bucket").distinct().collect()}
        commit = [(version, bucket, bucket in filled) for bucket in touched]
        self.spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def add_totals(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge for tables of totals: every column but ``key`` is summed."""
    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        totals = [F.sum(c).cast(current.schema[c].dataType).alias(c) for c in current.columns if c != key]
        return current.unionByName(changes.select(*current.columns)).groupBy(key).agg(*totals)
    return merge
