"""A Parquet table of the catalogue whose whole content is replaced at once.

New rows are written to a new folder beside the table's own.  Then the catalogue
entry is pointed at it, a change of one value: a query planned before reads the old
folder to its end, any later one the new folder.

Two runs that read the same state must not both replace it.  So a run first claims
that state, with a file that only one can create.  The file names the new
folder, which is complete by then; should the run stop before it changes the
catalogue, the next one does so first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from routeprio.sources.store import CommitConflict, file_system


class NamedTable:
    """The unpartitioned Parquet table ``name`` (with its database, if it has one)."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if described.get("Provider", "").lower() != "parquet" or "# Partition Information" in described:
            raise ValueError(f"{name} is not an unpartitioned Parquet table")
        self._fs, self._Path = file_system(spark, described["Location"])

    def _location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"].rstrip("/")

    def _claim(self, location: str):
        parent, folder = location.rsplit("/", 1)
        return self._Path(f"{parent}/_replaced/{folder}")

    def state(self) -> tuple[str, frozenset]:
        """Where the table lies and which files it has, after finishing a switch that another run has left undone."""
        location = self._location()
        while self._fs.exists(self._claim(location)):
            stream = self._fs.open(self._claim(location))
            try:
                successor = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            self._point_to(successor)
            location = successor
        self.spark.catalog.refreshTable(self.name)
        return location, self._files(location)

    def _files(self, location: str) -> frozenset:
        return frozenset((status.getPath().getName(), status.getLen(), status.getModificationTime())
                         for status in self._fs.listStatus(self._Path(location)))

    def write(self, frame: DataFrame) -> str:
        """Write rows to a new folder beside the table's; readers do not see them yet."""
        types = self.spark.table(self.name).schema
        folder = f"{self._location().rsplit('/', 1)[0]}/{self.name.rsplit('.', 1)[-1].strip('`')}-{uuid.uuid4().hex}"
        frame.select(*[frame[field.name].cast(field.dataType) for field in types]).write.mode("errorifexists").parquet(folder)
        return folder

    def switch(self, folder: str, state: tuple[str, frozenset]) -> None:
        """Make ``folder`` the table's content, if its state is still ``state``."""
        location, files = state
        if self._location() != location or self._files(location) != files:
            raise CommitConflict(f"{self.name} was changed by another writer")
        # The claim appears with its content: it is written under another name and then renamed.
        staged, claim = self._Path(f"{folder.rsplit('/', 1)[0]}/_replaced/.{uuid.uuid4().hex}"), self._claim(location)
        out = self._fs.create(staged, False)
        try:
            out.write(bytearray(folder.encode()))
        finally:
            out.close()
        if self._fs.exists(claim) or not self._fs.rename(staged, claim):
            raise CommitConflict(f"{self.name} was replaced by another writer")
        self._point_to(folder)

    def _point_to(self, folder: str) -> None:
        quoted = folder.replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{quoted}'")
        self.spark.catalog.refreshTable(self.name)
