"""Repository watchlist: raw export, typed table and its store.

The export is nine text columns.  The typed table converts ``created_at``
to a zone-free timestamp and ``deleted`` to a boolean, keeping everything
else as text (``updated_at`` holds the zero date, so it stays text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.schemas import WATCHLIST_COLUMNS, WATCHLIST_RAW, WATCHLIST_TYPED

# Only this exact layout is a valid creation time.
_CREATED_AT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The landed watchlist table (Parquet), every field as text."""
    return spark.read.schema(WATCHLIST_RAW).parquet(path)


def read_watchlist_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A watchlist CSV export with a header; every field stays text.

    Unquoted empty fields read as null and quoted empty fields as ''; no
    white space is trimmed.  ``multi_line`` allows quoted line breaks at the
    cost of reading each file in one task.
    """
    return (
        spark.read.schema(WATCHLIST_RAW)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def write_watchlist_csv(watchlist: DataFrame, path: str) -> None:
    """Write the raw watchlist as a CSV export with a header (replacing ``path``)."""
    (
        watchlist.select(*WATCHLIST_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def type_watchlist(raw: DataFrame) -> DataFrame:
    """Apply the declared types.

    ``created_at`` becomes TIMESTAMP_NTZ when it reads exactly as
    'YYYY-MM-DD HH:MM:SS' and is a real time (so the zero date is null);
    ``deleted`` is true for '1', false for '0', null otherwise.
    """
    created = F.when(F.col("created_at").rlike(_CREATED_AT), F.col("created_at").try_cast("timestamp_ntz"))
    deleted = F.when(F.col("deleted") == "1", F.lit(True)).when(F.col("deleted") == "0", F.lit(False))
    typed = raw.select(
        "id", "url", "owner_id", "name", "language",
        created.alias("created_at"),
        "forked_from",
        deleted.cast("boolean").alias("deleted"),
        "updated_at",
    )
    return typed


def store_watchlist(typed: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the stored watchlist table completely."""
    typed.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def read_stored_watchlist(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read the stored typed watchlist back."""
    return spark.read.format(fmt).options(**(options or {})).schema(WATCHLIST_TYPED).load(path)
