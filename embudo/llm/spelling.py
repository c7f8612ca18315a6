"""Groups of words that are probably spellings of one word.

Words that differ by one letter are found by PartEnum signatures. A word's
letters are a binary vector: one place for the first "e", another for the second,
and so on. A replaced letter changes two places, so one of three parts of the
vector stays as it was; an inserted letter changes one place, so one of two parts
does. Each signature holds one part, the word's length, and the half of the word
that the change leaves alone, which keeps the groups of common letters small.
Every such pair shares a signature; pairs that do are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.common import written

RUNS = re.compile("[a-zÀ-ÿ]+")


def words_of(text: str) -> list[str]:
    """The runs of Latin letters in a text, with A-Z in lower case."""
    return RUNS.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def word_counts(docs: DataFrame, *, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """`word, n`: the words of all texts with at least `least_length` letters
    and `least_count` occurrences. Null and empty texts hold none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            found = [(word, n) for word, n in counts.items() if len(word) >= least_length]
            counts.clear()
            words, numbers = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

        for batch in batches:
            for item in batch.column(0):
                counts.update(words_of(item.as_py() or ""))
                if len(counts) > 1_000_000:
                    yield rows()
        yield rows()

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_parts(word: str, count: int) -> list[str]:
    """The letters of a word, dealt to `count` parts by letter and by how often
    it has occurred before."""
    parts, seen = [""] * count, 0
    letters = sorted(word)
    for at, letter in enumerate(letters):
        seen = seen + 1 if at and letters[at - 1] == letter else 0
        parts[(ord(letter) + seen) % count] += letter
    return parts


def signatures(word: str) -> list[int]:
    """Numbers of which two words have one in common if they differ by one
    inserted, deleted or replaced letter."""
    size = len(word)
    found = []
    # As a word of its length, as the shorter one of a pair and as the longer one.
    for kind, count, length in (("same", 3, size), ("next", 2, size), ("next", 2, size - 1)):
        half = length // 2
        halves = "<" + word[:half], ">" + word[size - (length - half) :]
        for number, part in enumerate(letter_parts(word, count)):
            found += [xxhash.xxh3_64_intdigest(f"{kind} {length} {number} {part} {side}") for side in halves]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """`word, n, other, other_n`: all pairs of words that differ by exactly one
    inserted, deleted or replaced letter, each in both directions.

    `words` has `word, n`, each word once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = [signatures(word) for word in part.column(0).to_pylist()]
                keys = pa.array([key - 2**63 for item in found for key in item], pa.int64())
                of = pa.array([i for i, item in enumerate(found) for _ in item], pa.int64())
                yield pa.RecordBatch.from_arrays([keys, part.column(0).take(of), part.column(1).take(of)], ["key", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "key long, word string, n long").repartition("key")
    other = signed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = signed.join(other, "key").where(near).select("word", "n", "other", "other_n").distinct()
    names = ("word", "n", "other", "other_n")
    back = [F.col(source).alias(name) for name, source in zip(names, ("other", "other_n", "word", "n"), strict=True)]
    return pairs.select(F.inline(F.array(F.struct(*names), F.struct(*back))))


def roots(forms: DataFrame) -> DataFrame:
    """`word, root` from `word, form`: the last word that following the forms
    leads to. Each round doubles the steps taken; forms must not form a circle."""
    current = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = written(current.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), "ahead"), "roots")
        if moved.where("ahead IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        current = moved.drop("ahead")


def spelling_variants(words: DataFrame, *, times: int = 2) -> DataFrame:
    """`word, form, root, n, n_near, form_n` for every word of `word, n`.

    `form` is the most frequent of the `n_near` words that differ from it by one
    letter (of equally frequent ones the first in code-point order), if it is at
    least `times` as frequent, else null. `root` is where the forms of forms end:
    the word itself if it has no form. Words must be unique and not null; an
    empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    close = F.col("best.n") <= -times * F.col("n")
    found = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(close, F.col("best.other")).alias("form"), F.when(close, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
