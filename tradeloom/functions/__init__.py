"""Column expressions shared by the operators."""

from tradeloom.functions.text import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    nan_to_null,
    null_tokens,
    read_number,
    read_whole_int,
    strip_space,
    zero_pad,
)
from tradeloom.functions.pairs import canonical_pair, pair_key

__all__ = [
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "canonical_pair",
    "nan_to_null",
    "null_tokens",
    "pair_key",
    "read_number",
    "read_whole_int",
    "strip_space",
    "zero_pad",
]


def quoted(name: str) -> str:
    """A column name quoted for Spark, so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"
