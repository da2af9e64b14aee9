"""Helpers for building wide expressions as SQL strings.

Each PySpark column operation makes several JVM calls, which adds up to seconds for lists of a
hundred words or columns. The equivalent SQL string takes a single call.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Return a SQL string literal. Non-alphanumeric text is hex-encoded to avoid escaping."""
    return f"'{text}'" if text.isalnum() else f"string(x'{text.encode().hex()}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a literal ``array<string>`` column."""
    return F.expr(
        f"CAST(array({', '.join(map(string_literal, values))}) AS array<string>)"
    )


def is_in_sql(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over strings, which Spark evaluates as a hash lookup."""
    literals = ", ".join(map(string_literal, sorted(set(values))))
    return f"({expression} IN ({literals}))" if literals else "false"


def apply_higher_order_function(
    function_name: str, array: Column, lambda_sql: str
) -> Column:
    """Apply a higher-order function such as ``filter`` to an array column."""
    return F.call_function(function_name, array, F.expr(lambda_sql))


def let(name: str, value: Column, body: str) -> Column:
    """Bind ``value`` to ``name`` in the SQL ``body``. The value is computed once per row."""
    return F.get(
        apply_higher_order_function("transform", F.array(value), f"{name} -> {body}"), 0
    )


def without_codegen(expression: str) -> str:
    """Wrap an expression in an identity lambda to exclude its operator from whole-stage codegen.

    The JVM only JIT-compiles methods of up to 8 KB, and Spark does not fuse operators with lambdas.
    """
    return f"transform(array({expression}), same -> same)[0]"
