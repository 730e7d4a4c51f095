"""Cut a job's lineage through a table in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtrail.session import new_workspace


# Narrow rows, of some numbers each, that are worth a file.
ROWS_PER_FILE = 100_000


def files_for(rows: int) -> int:
    """The number of files that so many narrow rows fill."""
    return 1 + rows // ROWS_PER_FILE


def staged(df: DataFrame, job: str, most_files: int | None = None) -> DataFrame:
    """Write `df` once below spark.checkpoint.dir and return it as read back from there.

    Later steps then start from files that every executor can read, so a lost
    executor repeats no earlier work, and the planner knows the table's size.
    `most_files` joins the partitions of a small table: each file costs a task,
    and on a local disk also processes that set its permissions, each of which
    briefly counts as a second copy of the executor's memory.
    """
    path = new_workspace(df.sparkSession, job)
    if most_files:
        df = df.coalesce(most_files)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
