"""Intermediate tables of one job, removed as soon as nothing reads them any more."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_folder, write_table


class Scratch:
    """Writes tables to new folders of the shared work folder and removes only those."""

    def __init__(self):
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Compute a table once; later reads don't depend on any executor."""
        folder = work_folder(df.sparkSession, "table")
        table = write_table(df, folder)
        self._folders[id(table)] = (table, folder)
        return table

    def again(self, table: DataFrame) -> DataFrame:
        """The same table with columns of its own, to join it with itself."""
        return table.sparkSession.read.schema(table.schema).parquet(self._folders[id(table)][1])

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`write` returned; nothing lazy may still read them."""
        for table in tables:
            _, folder = self._folders.pop(id(table))
            path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
