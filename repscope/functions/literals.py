"""Large constant expressions written as SQL text.

Building a set of thousands of words through the Column API costs one
round trip to the JVM per word; the same expression as SQL text is parsed in
one call.  Values are quoted for Spark SQL string literals.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(expr: str, words: Iterable[str]) -> str:
    """``expr IN (...)`` over ``words``; ``false`` for an empty set."""
    items = ", ".join(sql_string(w) for w in words)
    return f"({expr} IN ({items}))" if items else "false"


def sql_string_array(words: Iterable[str]) -> str:
    """An ``array<string>`` literal."""
    items = ", ".join(sql_string(w) for w in words)
    return f"array({items})" if items else "cast(array() as array<string>)"


def sql_ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"
