"""One way to read tables that lie in files, relational databases or document collections."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class StoredTable(NamedTuple):
    """Where a table lies: a Spark data source, its path if it has one, and its options.

    Files are ``StoredTable("parquet", "/data/log")``, a relational table
    ``StoredTable("jdbc", None, {"url": ..., "dbtable": ...})``, a collection
    ``StoredTable("json", "/data/docs")`` or ``StoredTable("mongodb", None, {...})``.
    """

    format: str
    path: str | None = None
    options: dict[str, str] = {}

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table with the declared columns and types; nothing is written."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.format != "jdbc":  # a database declares its own types
            reader = reader.schema(schema)
        rows = reader.load(self.path) if self.path else reader.load()
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
