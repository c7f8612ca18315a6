"""Subword pieces of a SentencePiece BPE vocabulary, encoded and decoded through
a table of distinct chunks.

No piece of such a vocabulary holds a white-space marker after another
character. A marked word (its markers and what follows them) is therefore
segmented alone, whatever surrounds it: each distinct one is segmented once, and
the ids of a text are looked up in the table in the order of its words.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import read_table
from embudo.llm.packing import tokenizer_file

MARKER = "▁"
"""Stands for a space within pieces."""
CHUNKS = re.compile(f"{MARKER}*[^{MARKER}\n]+|{MARKER}+|\n")


class PieceEncoder:
    """Encodes whole texts from a table of up to `most` distinct chunks."""

    def __init__(self, path: str, most: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.most = SentencePieceProcessor(model_file=path), most
        for piece in map(self.model.id_to_piece, range(self.model.get_piece_size())):
            if MARKER in piece.lstrip(MARKER) or "\n" in piece:
                raise ValueError(f"piece {piece!r} crosses a marker or a line")
        self.table: dict[str, bytes] = {}
        self.first, self.last = (array("I", [number]).tobytes() for number in (self.model.bos_id(), self.model.eos_id()))
        self.lead = len(self.model.encode("\n"))

    def learn(self, chunks: list[str]) -> None:
        """Segment each chunk. It is put on a line of its own, as the start of a
        text would get a marker; the ids of that start are left out."""
        found = self.model.encode(["\n" + chunk for chunk in chunks], num_threads=1)
        self.table.update((chunk, array("I", ids[self.lead :]).tobytes()) for chunk, ids in zip(chunks, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers, with begin and end."""
        marked = [CHUNKS.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        if len(self.table) > self.most:  # short chunks are the ones that recur
            self.table = {chunk: ids for chunk, ids in self.table.items() if len(chunk) <= 8}
        self.learn(list(set().union(*marked).difference(self.table)))
        return [b"".join([self.first, *map(self.table.__getitem__, chunks), self.last]) for chunks in marked]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each list of ids."""
        return self.model.decode([np.frombuffer(item, "<u4").tolist() for item in ids], num_threads=1)


def encoded(
    docs: DataFrame, model_path: str, *, id: str = "doc_id", text: str = "text", block_chars: int = 4_000_000
) -> DataFrame:
    """`id, ids`: the piece ids of each whole text with begin and end ids, as
    little-endian 32-bit numbers in one binary value.

    The model must be a BPE model that changes no characters and has pieces for
    single bytes.
    Null texts count as empty: they have the begin and the end id alone. Every
    row gives one row, repeated and null identifiers included; other columns are
    ignored, and an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(encoder.encode(texts), pa.binary())], ["id", "ids"])

        for batch in batches:
            for number, item in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(number.as_py())
                texts.append(item.as_py() or "")
                held += len(texts[-1])
                if held >= block_chars:
                    yield block()
                    ids, texts, held = [], [], 0
        if ids:
            yield block()

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(encode, "id long, ids binary")


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """`id, text` from the `id, ids` that `encoded` gives; null ids give null."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        texts = iter(PieceEncoder(model_path).decode(column.drop_null().to_pylist()))
        return pa.array([next(texts) if known else None for known in column.is_valid().to_pylist()], pa.string())

    return tokens.select("id", text_of("ids").alias("text"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of the text
    decoded from them, to compare tokenizations."""
    path = tokenizer_file("piece_bpe_32k.model")
    tokens = encoded(read_table(spark, tables_dir, "documents"), path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path)

        def sha256(values: list[bytes]) -> pa.Array:
            return pa.array([hashlib.sha256(value).hexdigest() for value in values], pa.string())

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(1).to_pylist()
                texts = [text.encode() for text in encoder.decode(ids)]
                sizes = pa.array([len(item) // 4 for item in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), sizes, sha256(ids), sha256(texts)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
