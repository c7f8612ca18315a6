"""Column expressions for raw export text: null markers and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from embudo.config import NULL_TOKENS

# Characters with the Unicode White_Space property, as a regex class usable by
# both Java and RE2 regex engines.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same characters as text.
UNICODE_SPACES = (
    "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
)


def sql_text(value: str) -> str:
    """`value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(values: tuple[str, ...]) -> Column:
    """A constant array of strings, built as one SQL literal (a single call
    into the JVM rather than one per element)."""
    return F.expr("array(" + ", ".join(sql_text(v) for v in values) + ")") if values else F.array()


def null_if_token(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null when it equals one of the null markers exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.array_contains(text_array(tokens), c), c)


def strip_unicode_space(col: Column | str) -> Column:
    """Removes leading and trailing Unicode white space (tabs, no-break spaces ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_SPACES))


def split_words(col: Column | str) -> Column:
    """Splits text on runs of Unicode white space, dropping empty pieces."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, UNICODE_SPACE_CLASS + "+")
    return F.filter(parts, lambda w: w != F.lit(""))
