"""Helpers to write Spark SQL expression text from Python values."""

from __future__ import annotations


def lit(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\r", "\\r").replace("\n", "\\n") + "'"


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def in_list(values) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"
