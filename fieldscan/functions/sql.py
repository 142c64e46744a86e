"""Helpers for writing column rules as Spark SQL expression text.

A rule built as one SQL expression is parsed once in the JVM, instead of being assembled
from many small Python calls; the optimizer sees the same expression either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name(column: str) -> str:
    """A column name, quoted for SQL text (a ready expression in parentheses passes through)."""
    if column.startswith("(") or column.startswith("`"):
        return column
    return ".".join(f"`{part}`" for part in column.split("."))


def expr(text: str) -> Column:
    return F.expr(text)
