"""Packing documents into training sequences.

The documents of a partition form one stream of tokens that keeps their order.
Dynamic programming chooses where to cut it into windows: at the end of a
document, or, at a penalty, at the end of a sentence. The cost is the padding of
each window plus the penalties; a monotone queue holds the candidates for the
previous cut, so that the work grows with the number of boundaries alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from embudo.llm.common import byte_characters, read_table

SENTENCE_MARKS = frozenset(".!?|")
"""A word that ends in one of these ends a sentence, or a cell of a table."""
MARK = "\x01"
"""A control character that is a token of its own."""
MARK_LETTER = "\u0101"
"""The letter that stands for the mark's byte in byte-level vocabularies."""
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
MARKED_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]+)")
"""Lower-case Latin letters and punctuation, which the tokenizer takes apart."""
BYTE_LETTERS = {
    letter: "".join(byte_characters()[byte] for byte in letter.encode()) for letter in map(chr, range(0xDF, 0x100)) if letter != "÷"
}
"""Those letters beyond ASCII as byte-level vocabularies write them."""
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def split_chunks(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Numbers(dict):
    """Numbers chunks in the order in which they are first looked up."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all given ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ChunkEncoder:
    """Token ids of whole texts, from the ids of the chunks between spaces and line feeds.

    The tokenizer drops white space and never joins letters across it, so a
    text's ids are those of its chunks in turn. Chunks repeat: each is numbered,
    encoded once and remembered, up to about `most` chunks at a time. The ids of
    all chunks lie in one array, from which those of a text are taken together.
    """

    def __init__(self, path: str, most: int = 800_000):
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most = most
        self.plain = Tokenizer.from_str(self.tokenizer.to_str())
        self.plain.normalizer = Sequence([])
        self.words = Tokenizer.from_str(self.plain.to_str())
        self.words.pre_tokenizer = WhitespaceSplit()
        self.mark = int(self.ids_of(MARK, self.plain)[0])
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids = np.empty(0, "<u4")
        self.starts = self.sizes = np.empty(0, np.int64)
        self.closing = np.empty(0, bool)

    def may_lower(self, text: str) -> bool:
        """Other scripts are left to the tokenizer, whose rules for them differ.
        So are special tokens, which it looks for before it lowers a text."""
        lowered = text.lower()
        return is_latin(text) and not any(token in lowered for token in self.special)

    def encode(self, texts: list[str]) -> list[list[bytes]]:
        """For each text, the ids of its sentences as little-endian 32-bit numbers.
        What follows the last sentence end comes last, and may be empty."""
        if len(self.numbers) > self.most:
            self.keep_short()
        if not texts:
            return []
        found: list[int] = []
        lasts = []
        for text in texts:
            found += map(self.numbers.__getitem__, split_chunks(text.lower() if self.may_lower(text) else text))
            lasts.append(len(found) - 1)
        self.learn()
        numbers = np.array(found)
        sizes = self.sizes[numbers]
        content = self.ids[spread(self.starts[numbers], sizes)].tobytes()
        closing = np.flatnonzero(self.closing[numbers])
        cuts = np.sort(np.concatenate([closing, lasts]))
        ends = (4 * np.cumsum(sizes)[cuts]).tolist()
        pieces = [content[start:end] for start, end in pairwise([0, *ends])]
        bounds = np.searchsorted(cuts, lasts, side="right").tolist()
        return [pieces[start:end] for start, end in pairwise([0, *bounds])]

    def keep_short(self) -> None:
        """Forget the longer chunks; short ones are those that recur."""
        kept = [(chunk, number) for chunk, number in self.numbers.items() if len(chunk) <= 8]
        if len(kept) > self.most // 2:
            self.forget()
            return
        old = np.array([number for _, number in kept], np.int64)
        self.numbers = Numbers((chunk, number) for number, (chunk, _) in enumerate(kept))
        self.ids = self.ids[spread(self.starts[old], self.sizes[old])]
        self.sizes, self.closing = self.sizes[old], self.closing[old]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def learn(self) -> None:
        """Encode the chunks numbered since the last call. A word with punctuation
        behind it has the ids of both in turn; plain words need none of the
        tokenizer's rules for splitting text."""
        known = len(self.sizes)
        joined = [
            (number, self.numbers[found[1]], self.numbers[found[2]])
            for number, chunk in enumerate(list(islice(self.numbers, known, None)), known)
            if (found := MARKED_WORD.fullmatch(chunk))
        ]
        whole, words, marks = np.array(joined, np.int64).reshape(-1, 3).T
        chunks = list(islice(self.numbers, known, None))
        plain = np.array([PLAIN_WORD.fullmatch(chunk) is not None for chunk in chunks], bool)
        single = np.ones(len(chunks), bool)
        single[whole - known] = False
        ids, held = [self.ids], len(self.ids)
        starts, sizes = np.append(self.starts, np.zeros(len(chunks), np.int64)), np.append(self.sizes, np.zeros(len(chunks), np.int64))
        for encode, places in ((self.encode_words, plain), (self.encode_chunks, single & ~plain)):
            numbers = np.flatnonzero(places)
            for at in range(0, len(numbers), 2000):
                part = numbers[at : at + 2000]
                found, ends = encode([chunks[place] for place in part.tolist()])
                starts[known + part] = held + np.append(0, ends[:-1] + 1)
                sizes[known + part] = np.diff(ends, prepend=-1) - 1
                ids.append(found)
                held += len(found)
        self.ids = np.concatenate(ids)
        pairs = np.stack([words, marks], 1).ravel()
        sizes[whole] = sizes[words] + sizes[marks]
        starts[whole] = held + np.cumsum(sizes[whole]) - sizes[whole]
        self.ids = np.append(self.ids, self.ids[spread(starts[pairs], sizes[pairs])])
        self.starts, self.sizes = starts, sizes
        self.closing = np.append(self.closing, np.array([chunk[-1:] in SENTENCE_MARKS for chunk in chunks], bool))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words with a mark after each, and where the marks are."""
        text = f" {MARK_LETTER} ".join([*words, ""])
        for letter, written in BYTE_LETTERS.items():
            text = text.replace(letter, written)
        ids = self.ids_of(text, self.words)
        return ids, np.flatnonzero(ids == self.mark)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any chunks."""
        text = f" {MARK} ".join([*chunks, ""])
        ids = self.ids_of(text, self.plain if is_latin(text) and text == text.lower() else self.tokenizer)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) == len(chunks):
            return ids, ends
        if len(chunks) == 1:  # a chunk that holds the mark itself
            return ids, ends[-1:]
        each = [self.encode_chunks([chunk])[0] for chunk in chunks]
        return np.concatenate(each), np.cumsum([len(found) for found in each]) - 1

    def ids_of(self, text: str, tokenizer) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python process, which the tasks it runs one after another share."""
    return ChunkEncoder(path)


def choose_cuts(ends: list[int], penalties: list[int], window: int) -> list[int]:
    """The positions at which to cut a stream into windows.

    `ends` are the allowed positions in ascending order, the last being the
    stream's end; `penalties` is what a cut there costs. A window costs its
    padding, window - length. Where no boundary lies within reach, for a
    sentence longer than a window, full windows are cut off first.
    """
    allowed, costs = [0], [0]
    for end, penalty in zip(ends, penalties, strict=True):
        while end - allowed[-1] > window:  # full windows, free of padding
            allowed.append(allowed[-1] + window)
            costs.append(4 * window)
        if end > allowed[-1]:
            allowed.append(end)
            costs.append(penalty)
    previous = [0] * len(allowed)
    queue = deque([(0, 0, 0)])  # cost up to a cut plus its position, position, index
    for i in range(1, len(allowed)):
        end = allowed[i]
        while end - queue[0][1] > window:
            queue.popleft()
        least, _, previous[i] = queue[0]
        value = least + window + costs[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, i))
    cuts, i = [], len(allowed) - 1
    while i:
        cuts.append(allowed[i])
        i = previous[i]
    return cuts[::-1]


def powers_of_two(length: int) -> list[int]:
    """Ends of the pieces of a rest that needs no padding: sequences whose
    length is a power of two, largest first."""
    return list(accumulate(1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1))


class Packer:
    """Packs a stream of documents; keeps at most `stretch` tokens at a time."""

    def __init__(self, window: int, cut_penalty: int, end_id: int, first_sequence: int, stretch: int):
        self.window, self.cut_penalty, self.stretch = window, cut_penalty, stretch
        self.end = np.array([end_id], "<u4").tobytes()
        self.sequence = first_sequence
        self.docs: list[tuple[int, int, int, bytes]] = []  # id, ids before this part, ids of the document, ids held
        self.ends: list[int] = []
        self.penalties: list[int] = []
        self.held = 0

    def add(self, doc_id: int, sentences: list[bytes]) -> Iterator[tuple]:
        """Add a document, given by the ids of its sentences and of the rest after them."""
        ids = b"".join(sentences) + self.end
        ends = [self.held + size // 4 for size in accumulate(map(len, sentences[:-1]))]
        self.ends += ends
        self.penalties += [self.cut_penalty] * len(ends)
        count = len(ids) // 4
        self.docs.append((doc_id, 0, count, ids))
        self.held += count
        if self.ends and self.ends[-1] == self.held:
            self.penalties[-1] = 0
        else:
            self.ends.append(self.held)
            self.penalties.append(0)
        if self.held >= self.stretch:
            yield from self.flush(last=False)

    def flush(self, last: bool) -> Iterator[tuple]:
        """Give out the pieces of the windows that are settled. The last window
        stays open for the next documents, or is cut at powers of two."""
        if not self.held:
            return
        cuts = choose_cuts(self.ends, self.penalties, self.window)
        tail = cuts[-2] if len(cuts) > 1 else 0
        if not last:
            cuts = cuts[:-1]
        elif self.held - tail < self.window:
            cuts = cuts[:-1] + [tail + end for end in powers_of_two(self.held - tail)]
        settled = cuts[-1] if cuts else 0
        position, at, left = 0, 0, []
        for doc_id, before, count, ids in self.docs:
            size, start = len(ids) // 4, 0
            while start < size and at < len(cuts):
                length = min(size - start, cuts[at] - position)
                piece = ids[4 * start : 4 * (start + length)]
                offset = position - (cuts[at - 1] if at else 0)
                yield doc_id, before + start, length, zlib.crc32(piece), count, self.sequence + at, offset, piece
                start += length
                position += length
                at += position == cuts[at]
            if start < size:
                left.append((doc_id, before + start, count, ids[4 * start :]))
        self.sequence += len(cuts)
        self.docs = left
        self.held -= settled
        keep = [(end - settled, cost) for end, cost in zip(self.ends, self.penalties, strict=True) if end > settled]
        self.ends, self.penalties = [end for end, _ in keep], [cost for _, cost in keep]


def packed(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id: str = "doc_id",
    text: str = "text",
    window: int = 4096,
    cut_penalty: int = 16,
    end_id: int = 2,
    stretch: int = 1_000_000,
) -> DataFrame:
    """Pieces of documents and the place of each in a training sequence.

    Every document's ids, followed by `end_id`, are laid out without gaps in
    the order of the rows. A piece is `length` ids from `start` on of document
    `doc_id`, at `offset` of sequence `sequence_id`; `ids` holds them as
    little-endian unsigned 32-bit numbers. Sequences hold at most `window` ids.
    A cut inside a document costs as much as `cut_penalty` ids of padding. The
    end of each partition's stream is cut into lengths that are powers of two,
    which need no padding.

    Null and empty texts are documents of one id. Rows with equal or null
    identifiers are packed as separate documents. An empty table gives no rows;
    other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        packer = Packer(window, cut_penalty, end_id, TaskContext.get().partitionId() << 40, stretch)
        schema = pa.schema(
            [(name, pa.int64()) for name in (
                "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
            )] + [("ids", pa.binary())]
        )

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema,
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, texts = part.column(0).to_pylist(), [item or "" for item in part.column(1).to_pylist()]
                rows: list[tuple] = []
                for doc_id, sentences in zip(ids, encoder.encode(texts), strict=True):
                    rows += packer.add(doc_id, sentences)
                if rows:
                    yield table(rows)
        if rows := list(packer.flush(last=True)):
            yield table(rows)

    return docs.selectExpr(f"`{id}` AS id", f"`{text}` AS text").mapInArrow(pack, PIECES)


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packed(docs, tokenizer_file("word_bpe_49k.json")).drop("ids")
