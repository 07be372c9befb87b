"""Steps that several operators share: stored intermediate tables and running sums in two passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import new_work_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared checkpoint folder and read it back.

    Later steps then neither repeat the work behind it nor depend on the
    executors that did it.  Spark deletes the shuffle files behind the table as
    soon as it is written, so the steps of a job do not add up on disk.
    """
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def offsets(pieces: DataFrame, group: list[str], piece: str, total: str, out: str) -> DataFrame:
    """Sum of ``total`` over the earlier pieces of each group; one row per group and piece."""
    before = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(*group, piece, F.coalesce(F.sum(total).over(before), F.lit(0)).alias(out))


def running_sum(df: DataFrame, weight: Column, group: list[str], piece: str, order: list[Column | str],
                out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before each one in its group.

    A group is cut into pieces that sort one after the other.  The first pass
    totals the pieces, the second sums within each piece and adds the total of
    the pieces before it, so no task holds more than one piece of a group.
    ``group`` and ``piece`` must not be null.
    """
    totals = df.groupBy(*group, piece).agg(F.sum(weight).alias("__total"))
    inside = Window.partitionBy(*group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(out, F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .join(offsets(totals, group, piece, "__total", "__before"), [*group, piece])
            .withColumn(out, F.col(out) + F.col("__before")).drop("__before"))
