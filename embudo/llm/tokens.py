"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a partition are laid out in one array of symbols. An index
maps every mergeable pair to all positions where it occurs. Ranks are applied in
ascending order, each to all its occurrences at once; a merge makes new pairs at
its borders, whose positions join the lists of their ranks. In a trained
vocabulary a merge always ranks after those that made its parts, so this gives
every word the same tokens as merging it alone, lowest rank first.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import byte_characters, read_table
from embudo.llm.packing import tokenizer_file

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
FEW = 12
"""Up to this many occurrences are merged one by one, more as arrays."""


class Vocabulary:
    """The vocabulary and ranked merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids: dict[str, int] = content["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        characters = byte_characters()
        of = {character: byte for byte, character in enumerate(characters)}
        self.single = np.array([ids[character] for character in characters], np.int32)
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * self.size
        for token, number in ids.items():
            self.bytes[number] = bytes(map(of.__getitem__, token))
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        made = dict.fromkeys(self.single.tolist(), -1)
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            result = ids[left + right]
            if max(made[ids[left]], made[ids[right]]) >= rank or result in made:
                raise ValueError(f"merge {rank} comes before its parts or repeats a token")
            made[result] = rank
            self.ranks[ids[left] * self.size + ids[right]] = rank
            self.merged.append(result)
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 where it does not merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], -1)


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The token ids of each word; no word may be empty."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    count = int(ends[-1])
    # Position `count` is a wall: words are apart because their ends lead there.
    symbol = np.append(vocabulary.single[np.frombuffer(b"".join(words), np.uint8)], -1).astype(np.int32)
    after = np.arange(1, count + 2, dtype=np.int32)
    after[ends - 1] = count
    after[count] = count
    before = np.arange(-1, count, dtype=np.int32)
    before[ends - lengths] = count
    before[count] = count

    occurrences: dict[int, list] = {}
    active: list[int] = []

    def note(ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to the lists of their ranks."""
        real = ranks >= 0
        ranks, positions = ranks[real], positions[real]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        bounds = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *bounds.tolist()] if len(ranks) else []
        for start, end, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist(), strict=False):
            if rank not in occurrences:
                occurrences[rank] = []
                heapq.heappush(active, rank)
            occurrences[rank].append(positions[start:end])

    start = np.arange(count, dtype=np.int32)
    start = start[after[:-1] != count]
    note(vocabulary.find(symbol[start], symbol[after[start]]), start)

    symbols, nexts, previous = memoryview(symbol), memoryview(after), memoryview(before)
    ranks_of, size = vocabulary.ranks, vocabulary.size
    left_right = {rank: divmod(pair, size) for pair, rank in ranks_of.items()}
    while active:
        rank = heapq.heappop(active)
        lists = occurrences.pop(rank)
        left, right = left_right[rank]
        result = vocabulary.merged[rank]
        if left == right or sum(map(len, lists)) <= FEW:
            for position in sorted({int(p) for part in lists for p in part}):
                other = nexts[position]
                if symbols[position] != left or symbols[other] != right:
                    continue  # an earlier merge has changed this pair
                symbols[position], symbols[other] = result, -1
                follower, leader = nexts[other], previous[position]
                nexts[position] = follower
                if follower != count:
                    previous[follower] = position
                for a, b in ((leader, position), (position, follower)):
                    if a != count and b != count:
                        found = ranks_of.get(symbols[a] * size + symbols[b])
                        if found is not None:
                            if found not in occurrences:
                                occurrences[found] = []
                                heapq.heappush(active, found)
                            occurrences[found].append((a,))
            continue
        positions = np.concatenate([np.asarray(part, np.int32) for part in lists])
        others = after[positions]
        valid = (symbol[positions] == left) & (symbol[others] == right)
        positions, others = positions[valid], others[valid]
        symbol[positions] = result
        symbol[others] = -1
        followers = after[others]
        after[positions] = followers
        before[followers] = positions
        before[count] = count
        leaders = before[positions]
        starts = np.concatenate([leaders[leaders != count], positions[followers != count]])
        if len(starts):
            note(vocabulary.find(symbol[starts], symbol[after[starts]]), starts)

    kept = symbol[:-1] >= 0
    sizes = np.add.reduceat(kept, ends - lengths, dtype=np.int64)
    return np.split(symbol[:-1][kept], np.cumsum(sizes)[:-1])


class Encoder:
    """Encodes whole texts, remembering the ids of up to `most` words."""

    def __init__(self, vocabulary: Vocabulary, most: int = 600_000):
        self.vocabulary, self.most = vocabulary, most
        self.known: dict[str, bytes] = {}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand for themselves."""
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        parts = self.special.split(text)
        return [word for part in parts for word in ([part] if part in self.vocabulary.special else WORDS.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > self.most:  # short words are the ones that recur
            self.known = {word: ids for word, ids in self.known.items() if len(word) <= 8}
        for token, number in self.vocabulary.special.items():
            self.known[token] = np.array([number], "<i4").tobytes()
        split = [self.split(text) for text in texts]
        new = sorted(set().union(*split).difference(self.known))
        if new:
            found = encode_words([word.encode("utf-8", "surrogatepass") for word in new], self.vocabulary)
            self.known.update(zip(new, (ids.astype("<i4").tobytes() for ids in found), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encoded(
    docs: DataFrame, tokenizer_path: str, *, id: str = "doc_id", text: str = "text", block_chars: int = 8_000_000
) -> DataFrame:
    """`id, ids`: the token ids of each whole text, as little-endian 32-bit
    numbers in one binary value.

    Null texts count as empty and have no ids. Texts are encoded in blocks of
    about `block_chars` characters, each with one pair index. Every row gives
    one row, repeated and null identifiers included; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(tokenizer_path))
        ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            found = pa.array(encoder.encode(texts), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), found], ["id", "ids"])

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


def decode(ids: bytes, vocabulary: Vocabulary) -> bytes:
    """The text of token ids in UTF-8. Bytes that are no text become U+FFFD."""
    content = b"".join(map(vocabulary.bytes.__getitem__, np.frombuffer(ids, "<i4").tolist()))
    return content.decode("utf-8", "replace").encode()


def decoded(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """`id, text` from the `id, ids` that `encoded` gives; null ids give null."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(tokenizer_path)
        return pa.array([None if ids is None else decode(ids, vocabulary).decode() for ids in column.to_pylist()], pa.string())

    return tokens.select("id", text_of("ids").alias("text"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text
    decoded from them, to compare tokenizations and prove them lossless."""
    path = tokenizer_file("byte_bpe_50k.json")
    tokens = encoded(read_table(spark, tables_dir, "documents"), path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        decimal = list(map(str, range(vocabulary.size)))
        for batch in batches:
            rows = []
            for number, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                listed = ",".join(map(decimal.__getitem__, np.frombuffer(ids, "<i4").tolist()))
                texts = listed.encode(), decode(ids, vocabulary)
                rows.append((number, len(ids) // 4, *(hashlib.sha256(item).hexdigest() for item in texts)))
            if rows:
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
