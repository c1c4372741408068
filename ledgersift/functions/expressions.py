"""Helpers for building Spark SQL expression strings.

Each Column API operator costs about a dozen Py4J calls into the JVM. Expressions that are
repeated across many columns, or rebuilt for every streaming micro-batch, are therefore written
in SQL and passed in a single call.
"""

import re
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | float | int | bool | date | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: Constant) -> str:
    """Format a constant as a SQL literal. Floats must be finite and round-trip exactly as doubles.

    Strings containing special characters are hex-encoded to prevent SQL injection.
    """
    match value:
        case None:
            return "NULL"
        case float():
            return f"{value!r}D"
        case date():
            return f"DATE '{value}'"
        case str() if re.fullmatch(r"[\w ./?+-]*", value):
            return f"'{value}'"
        case str():
            return f"string(X'{value.encode().hex()}')"
    return str(value)


def sql_list(values: Iterable[Constant]) -> str:
    """Format constants as comma-separated SQL literals."""
    return ", ".join(map(sql_literal, values))


def array_literal(values: Iterable[Constant]) -> Column:
    """Return a literal array column."""
    return F.expr(f"array({sql_list(values)})")


def long_expression(sql: str) -> Column:
    """Wrap a long SQL expression so that Spark's codegen puts it in a separate method.

    A few long expressions in one projection can generate a method too large for the JVM to
    JIT-compile. Referencing the expression twice triggers subexpression elimination, which
    extracts it into its own method and still evaluates it only once.
    """
    expression = F.expr(sql)
    return F.greatest(expression, expression)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex}"
