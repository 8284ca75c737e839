"""Shared handling of input rows: ids, texts, extra columns and result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A missing id takes part as the largest one, so such a row never counts as an earlier copy.
LAST_ID = 2**63 - 1


def packed(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row`` (every input column but the text), ``doc`` (the id as long) and ``body`` (the text).

    Packing the input keeps its columns, whatever their names, apart from working columns.
    """
    return df.select(
        F.struct(*[_column(df, c) for c in df.columns if c != text_column]).alias("row"),
        F.coalesce(_column(df, id_column).cast("long"), F.lit(LAST_ID)).alias("doc"),
        _column(df, text_column).cast("string").alias("body"),
    )


def row_and(df: DataFrame, added: str) -> StructType:
    """The schema of ``row`` as in ``df`` and the ``added`` columns (as in SQL)."""
    return StructType([df.schema["row"], *StructType.fromDDL(added).fields])


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The input's ``columns`` out of ``row``, with ``added`` in the place of equal names or after them."""
    new = {name.lower(): name for name in added}
    old = [
        added[new.pop(c.lower())].alias(c) if c.lower() in new else F.col("row").getField(c).alias(c)
        for c in columns
    ]
    return df.select(*old, *[added[name].alias(name) for name in new.values()])


def _column(df: DataFrame, name: str) -> Column:
    return df["`" + name.replace("`", "``") + "`"]
