"""Helpers for building SQL expression strings.

Every `Column` method is a call into the JVM. Expressions with hundreds of terms, such as distances
to all centers or validation of every field, are much faster to build as a single SQL string.
"""


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and reserved words are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a SQL literal for a finite double with no loss of precision."""
    return f"({float(value)!r}D)"
