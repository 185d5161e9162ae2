"""Intermediate tables that a job writes for itself and deletes before it ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.session import fresh_work_dir

_written: dict[str, str] = {}  # paths of the tables written here in this run, by folder name


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work root and read it back."""
    path = fresh_work_dir(df.sparkSession, purpose)
    _written[path.rpartition("/")[2]] = path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables written by ``stage`` once nothing reads them any more; leave any other alone."""
    for table in tables:
        jvm, context = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc
        for name in {file.split("/")[-2] for file in table.inputFiles()}:
            if name in _written:
                path = jvm.org.apache.hadoop.fs.Path(_written.pop(name))
                path.getFileSystem(context.hadoopConfiguration()).delete(path, True)
    free_shuffles(tables[0].sparkSession)


def free_shuffles(spark: SparkSession) -> None:
    """Let shuffle files of finished jobs go.

    Spark removes them when the driver's JVM notices that they are unreachable, which a
    collection brings about.
    """
    spark.sparkContext._jvm.System.gc()
