"""Document-collection store for log rows.

A collection is written as one flat document per row and read back with an
explicit schema (never inferred from samples).  The default format is JSON
Lines in a folder; pass ``fmt="mongodb"`` and the connector's options
(connection URI, database, collection) when that connector is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_collection(
    rows: DataFrame, path: str | None = None, fmt: str = "json", options: dict[str, str] | None = None
) -> None:
    """Replace the collection with one document per row (created if missing)."""
    writer = rows.write.format(fmt).mode("overwrite").options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_collection(
    spark: SparkSession,
    schema: T.StructType,
    path: str | None = None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read documents with the declared fields; a missing field reads as null."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*[f.name for f in schema.fields])
