"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. The distinct words
of a text are encoded with every dictionary; the language whose dictionary
gives the smallest output is the prediction, since text of a language shares
its words and endings. A text is rejected when the two smallest outputs are too
close to tell apart for its length, or when its halves are in two languages.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import fold, read_table

UNDETERMINED = "und"
SEPARATORS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
"""Byte map that turns ASCII digits, marks and controls into spaces."""
BLOCK_BYTES = 65536
"""Texts are encoded in blocks of this length, so that the dictionary stays in
reach throughout a long text."""
SHORT_BYTES = 300
"""Shorter texts are repeated up to this length; below it the encoder stores
text as it is, and all languages would come out equal."""


def has_letter(text: str) -> bool:
    """Fractions, raised digits and Roman numerals are no letters."""
    return any(map(str.isalpha, text))


def distinct_words(text: str) -> bytes:
    """The text's distinct words in order, in lower case, between spaces.
    Repetition says nothing about the language, so each word counts once."""
    found = text.lower().encode("utf-8", "replace").translate(SEPARATORS).split()
    joined = b" " + b" ".join(dict.fromkeys(found)) + b" "
    return joined * (1 + SHORT_BYTES // len(joined)) if len(joined) < SHORT_BYTES else joined


def learn_dictionaries(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 600,
    dictionary_bytes: int = 131072,
) -> dict[str, bytes]:
    """Raw-content dictionaries, one per language named in `lang`.

    They are filled from at most `docs_per_language` documents of each
    language, drawn by a hash of the text, up to `dictionary_bytes`, of which
    one document takes a 32nd part at most. Rows without text or language are
    ignored; no usable row gives no dictionary.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    texts = F.approx_count_distinct(F.xxhash64("text"))  # copies are drawn together
    wanted = F.lit(False)
    for name, count in labelled.groupBy("lang").agg(texts).collect():  # a row for each language
        wanted |= (F.col("lang") == name) & (draw < 2.0 * docs_per_language / count)
    drawn = labelled.where(wanted)
    sample = defaultdict(list)
    for row in drawn.distinct().toLocalIterator():
        if has_letter(row["text"]) and len(sample[row["lang"]]) < 3 * docs_per_language:
            sample[row["lang"]].append(distinct_words(row["text"])[: dictionary_bytes // 32])
    return {
        name: b"".join(sorted(parts, key=zlib.crc32)[:docs_per_language])[:dictionary_bytes]
        for name, parts in sample.items()
    }


class Encoders:
    """Measures the encoded size of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.names = sorted(dictionaries)
        self.encoders = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.encoders.append(
                zstandard.ZstdCompressor(
                    level=level, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )

    def sizes(self, content: bytes) -> list[int]:
        blocks = [content[i : i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        return [sum(len(encoder.compress(block)) for block in blocks) for encoder in self.encoders]

    def saved_by_halves(self, content: bytes) -> float:
        """The part of the output that is saved when each half of the words may
        have its own language; 0 where halves are too short to tell."""
        if len(content) < 2 * SHORT_BYTES:
            return 0.0
        middle = len(content) // 2
        first, second = self.sizes(content[:middle]), self.sizes(content[middle:])
        together = min(a + b for a, b in zip(first, second, strict=True))
        return 1 - (min(first) + min(second)) / together

    def identify(self, text: str | None, min_margin: float, most_saved: float) -> tuple[str, float, bool]:
        """Language, score and whether the text is rejected."""
        if not text or not self.names or not has_letter(text):
            return UNDETERMINED, 0.0, True
        content = distinct_words(text)
        sizes = self.sizes(content)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        ranked = sorted(sizes)
        score = 1.0 / sum(math.exp(min(0, sizes[best] - size)) for size in sizes)
        narrow = len(ranked) > 1 and ranked[1] - ranked[0] < max(1, min_margin * ranked[0])
        return self.names[best], score, narrow or self.saved_by_halves(content) > most_saved


def identified(
    text: Column, dictionaries: dict[str, bytes], *, min_margin: float = 0.01, most_saved: float = 0.04
) -> Column:
    """A struct of `lang` (the predicted language), `score` (0 to 1) and
    `rejected`, for every whole text.

    Null texts and texts without letters get `und`, score 0 and are rejected.
    Other texts are rejected when the runner-up's output is larger by less than
    the share `min_margin`, or when encoding each half in its own language saves
    more than the share `most_saved`. Ties are always rejected and resolve to
    the language that sorts first.
    """

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = Encoders(dictionaries)
        for batch in batches:
            found = [encoders.identify(item.as_py(), min_margin, most_saved) for item in batch]
            langs, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["lang", "score", "rejected"],
            )

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A third of the documents, chosen by
    identifier, is held out from learning to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = learn_dictionaries(docs.where(fold("doc_id", 3) != 1))
    found = docs.select("doc_id", identified(F.col("text"), dictionaries).alias("found"))
    return found.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )
