"""Helpers for column references and string normalization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator, so that Catalyst does not inline it into every filter on it."""
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once however often it is referenced, even in an array lambda."""
    return F.transform(F.array(expr), lambda x: body(x))[0]


def trimmed(name: str) -> Column:
    """Trim leading and trailing spaces, preserving the column name."""
    return F.trim(name).alias(name)


def code(name: str) -> Column:
    """Trim and uppercase a status or category code, preserving the column name."""
    return F.upper(F.trim(name)).alias(name)


def is_blank_line(line: ColumnOrName) -> Column:
    """Check whether a line is empty or only ASCII whitespace. Most lines short-circuit on the first character."""
    starts_blank = F.ascii(line) <= ord(" ")
    return starts_blank & (F.btrim(line, F.lit(ASCII_WHITE_SPACE)) == "")
