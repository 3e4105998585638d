"""Column expressions over text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def spaced_words(text: Column) -> Column:
    """The runs of characters between ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def small_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Hand Python workers at most ``rows`` texts at a time, unless the session asks for fewer."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))
