"""A table that keeps its name in the catalog while each load replaces its contents.

Spark cannot overwrite a table that it is reading, and Parquet tables have no row-level merges.
A load therefore saves the whole new state as a catalog table of its own, and then points the
view that carries the table's name at it. Until that last step readers see the old state, so a
load that dies changes nothing. Saved states are never deleted here: whoever read the table
before a load can go on using what they read, and the deployment drops old states when it likes.

One writer per table is assumed. To outlive a session the table needs a persistent metastore.
A table format with row-level merges (Delta, Iceberg) would replace this module.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import CONSUMERS_SCHEMA, KEY_COLUMN, PARTITION_COLUMN
from tidemark.session import run_dir, use_utc

#: Size that one bucket's files should have.
BUCKET_BYTES = 256 * 1024 * 1024


def stored_bytes(table: DataFrame) -> int:
    """Size of the files behind a table; only their footers are read."""
    files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size").alias("bytes")).first()["bytes"] or 0


class NamedTable:
    """The table ``name`` with a fixed schema, partition columns and an optional bucket column.

    With ``bucket_by``, states are saved hash-bucketed on that column, so the next merge on it
    shuffles only the changes. The number of buckets is stored with the table. It follows the
    table's size: a merge into a table that has outgrown its buckets deals it into more.
    ``buckets`` sets the number for a table that is yet to be created.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: T.StructType = CONSUMERS_SCHEMA,
        partition_by: Sequence[str] = (PARTITION_COLUMN,),
        bucket_by: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = use_utc(spark)
        self.name = name
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.bucket_by = bucket_by
        self._first_buckets = buckets or spark.sparkContext.defaultParallelism

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """The current state. Later loads don't change what this DataFrame reads."""
        return self.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        """What the last write noted with the table; empty for a table that doesn't exist."""
        if not self.exists():
            return {}
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    @property
    def buckets(self) -> int:
        return int(self.properties().get("buckets", self._first_buckets))

    def _point_at(self, saved: str, buckets: int, notes: dict[str, str]) -> None:
        held = self.spark.table(saved).columns
        columns = ", ".join(
            f"CAST({f'`{f.name}`' if f.name in held else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        noted = {"saved_as": saved, "buckets": str(buckets), **notes}
        properties = ", ".join(f"'{key}' = '{value}'" for key, value in noted.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({properties}) AS SELECT {columns} FROM {saved}"
        )

    def write(self, state: DataFrame, buckets: int | None = None, **notes: str) -> None:
        """Replace the table's contents by ``state``, all at once, and note ``notes`` with it."""
        buckets = buckets or self.buckets
        saved = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema]
        writer = state.select(*columns).write.format("parquet").option("path", run_dir(self.spark, saved))
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if self.bucket_by:
            writer = writer.bucketBy(buckets, self.bucket_by)
        writer.saveAsTable(saved)
        self._point_at(saved, buckets, notes)

    def create_if_absent(self) -> bool:
        """Create the table empty unless it exists; True when it was created."""
        if self.exists():
            return False
        self.truncate()
        return True

    def add_columns(self, columns: T.StructType) -> None:
        """Widen the table by those of ``columns`` that it lacks, NULL in all rows, without rewriting it."""
        added = [f for f in columns if f.name not in self.schema.names]
        if added:
            self.schema = T.StructType([*self.schema, *added])
            noted = self.properties()
            notes = {key: noted[key] for key in noted.keys() & {"bucketed"}}
            self._point_at(noted["saved_as"], int(noted["buckets"]), notes)

    def create_over(self, path: str) -> None:
        """Create the table over Parquet files that already hold its rows, without copying them."""
        saved = f"parquet.`{path}`"
        size = stored_bytes(self.spark.table(saved))
        self._point_at(saved, max(self._first_buckets, math.ceil(size / BUCKET_BYTES)), {"bucketed": "false"})

    def truncate(self) -> None:
        """Remove all rows; the columns, partitioning and buckets stay."""
        self.write(self.spark.createDataFrame([], self.schema))

    def read_in_buckets(self, buckets: int | None = None) -> DataFrame:
        """The current state dealt over its buckets; shuffled only if its files don't lie that way yet."""
        noted = self.properties()
        held = int(noted["buckets"])
        if noted.get("bucketed") == "false" or (buckets or held) != held:
            return self.read().repartition(buckets or held, self.bucket_by)
        return self.read()

    def for_merge(self, changes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """The current state and ``changes``, dealt alike over the returned number of buckets."""
        noted = self.properties()
        buckets = int(noted["buckets"])
        if noted.get("bucketed") != "false":  # else they were just counted, and there are none to outgrow
            needed = math.ceil(stored_bytes(self.spark.table(noted["saved_as"])) / BUCKET_BYTES)
            buckets = needed if needed > 2 * buckets else buckets
        return self.read_in_buckets(buckets), changes.repartition(buckets, self.bucket_by), buckets


def consumers_table(spark: SparkSession, name: str, sized_by: DataFrame | None = None) -> NamedTable:
    """The consumers table: partitioned by creation year and bucketed by consumer id.

    Columns that were added to an existing table stay. ``sized_by`` is the table whose rows a first load brings, so that its buckets fit that load.
    """
    buckets = spark.sparkContext.defaultParallelism
    if sized_by is not None:
        buckets = max(buckets, math.ceil(stored_bytes(sized_by) / BUCKET_BYTES))
    schema = spark.table(name).schema if spark.catalog.tableExists(name) else CONSUMERS_SCHEMA
    return NamedTable(spark, name, schema, bucket_by=KEY_COLUMN, buckets=buckets)


def new_name(purpose: str) -> str:
    """A table name that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
