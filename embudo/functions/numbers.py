"""Column expressions that read amounts and counts out of export text.

Everything here is built from Spark's own functions (regex, higher-order array
functions), so it runs inside whole-stage code generation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from embudo.functions.text import split_words, sql_text

# A signed decimal number with an optional exponent, nothing else around it.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# English number words and their values: units, teens and tens.
UNIT_WORDS: dict[str, int] = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6,
    "seven": 7, "eight": 8, "nine": 9, "ten": 10, "eleven": 11, "twelve": 12,
    "thirteen": 13, "fourteen": 14, "fifteen": 15, "sixteen": 16,
    "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20, "thirty": 30,
    "forty": 40, "fifty": 50, "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90,
}
# Multiplier words. 'hundred' scales the running group; the others close it.
HUNDRED = "hundred"
SCALE_WORDS: dict[str, int] = {"thousand": 1_000, "million": 1_000_000, "billion": 1_000_000_000}
POINT = "point"
# Words that may appear at most once in a phrase.
ONCE_WORDS: tuple[str, ...] = ("thousand", "million", "billion", "point")


def _map_literal(values: dict[str, int]) -> Column:
    """A constant string -> bigint map, built as one SQL literal."""
    return F.expr("map(" + ", ".join(f"{sql_text(k)}, {int(v)}L" for k, v in values.items()) + ")")


def parse_number(col: Column | str) -> Column:
    """The text as a double when it is a plain signed decimal number (exponent
    allowed), else null. '1,250.00', '$5', '12d' and 'NaN' are not numbers."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def number_words(col: Column | str) -> Column:
    """The known number words of a phrase, lower-cased, hyphens read as spaces."""
    c = F.col(col) if isinstance(col, str) else col
    units, scales = _map_literal(UNIT_WORDS), _map_literal(SCALE_WORDS)
    words = split_words(F.regexp_replace(F.lower(c), "-", " "))
    return F.filter(
        words,
        lambda w: F.map_contains_key(units, w) | F.map_contains_key(scales, w)
        | (w == F.lit(HUNDRED)) | (w == F.lit(POINT)),
    )


def has_number_words(col: Column | str) -> Column:
    """True when the phrase holds at least one English number word."""
    return F.coalesce(F.size(number_words(col)) > 0, F.lit(False))


def words_to_number(col: Column | str) -> Column:
    """Value of an English number phrase such as 'one million two hundred
    thousand five' (1200005) or 'two point five' (2.5).

    Other words are ignored. Left to right: a unit or tens word adds to the
    running group; 'hundred' multiplies the group (1 if empty) by 100;
    'thousand', 'million', 'billion' multiply the group (1 if empty) and add it
    to the total. Digit words after 'point' are the decimals; all other words
    count there as before it ('two point five million' is 2000000.5). Null when the
    phrase has no number word, repeats a scale word or 'point', or overflows.

    One fold over the phrase's number words carries the total, the running
    group, the decimal digits and which once-only words were seen.
    """
    units, scales = _map_literal(UNIT_WORDS), _map_literal(SCALE_WORDS)
    bits = F.expr("map(" + ", ".join(f"{sql_text(w)}, {1 << i}" for i, w in enumerate(ONCE_WORDS)) + ")")
    zero = F.lit(0).cast("bigint")

    def group(cur: Column) -> Column:
        return F.when(cur == 0, F.lit(1).cast("bigint")).otherwise(cur)

    def step(acc: Column, w: Column) -> Column:
        total, cur, after_point = acc["total"], acc["cur"], acc["after_point"]
        digits, seen, bad = acc["digits"], acc["seen"], acc["bad"]
        bit = F.coalesce(F.try_element_at(bits, w), F.lit(0))
        unit = F.try_element_at(units, w)
        new_total = F.when(
            F.map_contains_key(scales, w),
            F.try_add(total, F.try_multiply(group(cur), F.try_element_at(scales, w))),
        ).otherwise(total)
        new_cur = (
            F.when(after_point & (unit < 10), cur)
            .when(unit.isNotNull(), F.try_add(cur, unit))
            .when(w == F.lit(HUNDRED), F.try_multiply(group(cur), F.lit(100).cast("bigint")))
            .when(F.map_contains_key(scales, w), zero)
            .otherwise(cur)
        )
        new_digits = F.when(after_point & (unit < 10), F.concat(digits, unit.cast("string"))).otherwise(digits)
        return F.struct(
            new_total.alias("total"),
            new_cur.alias("cur"),
            (after_point | (w == F.lit(POINT))).alias("after_point"),
            new_digits.alias("digits"),
            seen.bitwiseOR(bit).alias("seen"),
            (bad | ((seen.bitwiseAND(bit)) != 0)).alias("bad"),
            F.lit(True).alias("any"),
        )

    def finish(acc: Column) -> Column:
        whole = F.try_add(acc["total"], acc["cur"])
        value = F.when(acc["digits"] == F.lit(""), whole.cast("double")).otherwise(
            F.concat(whole.cast("string"), F.lit("."), acc["digits"]).cast("double")
        )
        return F.when(acc["any"] & ~acc["bad"], value)

    start = F.struct(
        zero.alias("total"), zero.alias("cur"), F.lit(False).alias("after_point"),
        F.lit("").alias("digits"), F.lit(0).alias("seen"), F.lit(False).alias("bad"), F.lit(False).alias("any"),
    )
    return F.aggregate(number_words(col), start, step, finish)


def amount_reading(col: Column | str) -> Column:
    """The number an amount text stands for, in digits or words, else null.

    Numeric text never holds a number word, so the cheap numeric test runs
    first and the word fold only sees the few texts that are not numbers."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")).otherwise(words_to_number(c))


def amount_value(col: Column | str) -> Column:
    """Cleaned amount: the number phrase value if it has one, else the text as a
    number, else 0 (null, placeholders, '1,250.00', '$5' ...)."""
    return F.coalesce(amount_reading(col), F.lit(0.0))


def exact_sum(col: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum of a double column (an aggregate, or a window sum), the same in any order of rows,
    so that equal totals tie. Amounts count to nine decimals; those from 10^18 on,
    beyond the range of decimals, are added as doubles. Null if all are null."""
    c = F.col(col) if isinstance(col, str) else col
    usual = F.abs(c) < 1e18
    total, large = F.sum(F.when(usual, c).cast("decimal(28,9)")), F.sum(F.when(~usual, c))
    if over is not None:
        total, large = total.over(over), large.over(over)
    total = total.cast("double")
    return F.when(total.isNull(), large).when(large.isNull(), total).otherwise(total + large)


def count_value(col: Column | str) -> Column:
    """Cleaned count: the text as a number, else 0 ('Sin datos', words, null)."""
    return F.coalesce(parse_number(col), F.lit(0.0))
