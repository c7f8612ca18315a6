"""Language-model scores by deleted interpolation.

The probability of a word mixes its smoothed frequency, its relative frequency
and its relative frequency after the previous word. The mixture depends on how
often the previous word was seen; its weights are learned by expectation
maximisation on a part of the training documents whose counts are deleted first.

Counts never pass through one place. Documents are packed into shards; each
shard asks for the corpus counts of its own distinct words and word pairs, which
are dealt to buckets by hash, summed there over all shards and sent back.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import fold, read_table, words, written
from embudo.llm.near_dedup import MIX, WordHashes

END = np.uint64(1)
"""Stands for the end of a document, and for what comes before its first word."""
COUNTS = ("words_all", "words_deleted", "pairs_all", "pairs_deleted")
ZERO = -999
"""Marks a probability of zero where ratios are kept as quarters of a binary logarithm."""


def shards(docs: DataFrame, *, id: str, text: str, training: Column, held_out: Column, shard_chars: int) -> DataFrame:
    """`shard, content`: documents packed together, with their roles: 0 only to
    be scored, 1 training, 2 training and used to learn the mixture."""
    role = F.when(~training, 0).when(held_out, 2).otherwise(1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def shard() -> pa.RecordBatch:
            content = zstandard.compress(pickle.dumps(tuple(zip(*held, strict=True))), 3)
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([content], pa.binary())], ["shard", "content"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(row)
                size += len(row[2] or "")
                if size >= shard_chars:
                    yield shard()
                    number, held, size = number + 1, [], 0
        if held:
            yield shard()

    rows = docs.select(F.col(id).cast("long").alias("id"), role.alias("role"), F.col(text).alias("text"))
    return rows.mapInArrow(pack, "shard long, content binary")


class Shard:
    """The token stream of a shard and its distinct words and word pairs."""

    def __init__(self, content: bytes, hashes: WordHashes):
        self.ids, self.roles, texts = pickle.loads(zstandard.decompress(content))
        parts, self.lengths = [], []
        for text in texts:
            found = words(text)
            parts += [np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)), [END]]
            self.lengths.append(len(found) + 1)
        tokens = np.concatenate(parts).astype(np.uint64)
        before = np.append(END, tokens[:-1])
        pairs = (before * MIX ^ tokens) * MIX
        pairs ^= pairs >> np.uint64(31)
        self.role = np.repeat(self.roles, self.lengths)
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair_at = np.unique(pairs, return_inverse=True)
        self.before_at = np.append(np.searchsorted(self.words, END), self.word_at[:-1])


def bucket_order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that groups keys by bucket, and where each bucket ends."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))


def key_bytes(keys: np.ndarray) -> bytes:
    """Ascending keys, compressed: differences, with bytes of the same rank together."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    return zstandard.compress(gaps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def keys_of(data: bytes) -> np.ndarray:
    """The keys that key_bytes compressed."""
    gaps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(gaps, dtype=np.uint64)


def requests(packed: DataFrame, buckets: int) -> DataFrame:
    """Each shard's distinct keys with its own counts, a row per kind and bucket
    that has any of them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for number, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                shard = Shard(content.as_py(), hashes)
                for kind, keys, at in ((0, shard.words, shard.word_at), (1, shard.pairs, shard.pair_at)):
                    order, ends = bucket_order(keys, buckets)
                    counted = [np.bincount(at, shard.role >= least, len(keys))[order].astype(np.uint32) for least in (1, 2)]
                    used = np.flatnonzero(np.diff(ends, prepend=0))
                    asked, *counted = (np.split(column, ends[used[:-1]]) for column in (keys[order], *counted))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(used), pa.int64()), pa.array([kind] * len(used), pa.int32()), pa.array(used, pa.int32())]
                        + [pa.array(map(key_bytes, asked), pa.binary())]
                        + [pa.array([zstandard.compress(part.tobytes(), 1) for part in column], pa.binary()) for column in counted],
                        ["shard", "kind", "bucket", "keys", "all", "deleted"],
                    )

    return packed.mapInArrow(ask, "shard long, kind int, bucket int, keys binary, `all` binary, deleted binary")


def answers(asked: DataFrame) -> DataFrame:
    """The corpus counts of the keys asked for, compressed and in the order of
    the request. A row with a null shard holds the bucket's `facts`: its distinct
    keys and their occurrences, with and without the deleted documents."""

    def total(table: pa.Table) -> pa.Table:
        keys = [keys_of(item) for item in table["keys"].to_pylist()]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(item) for item in keys])[:-1]
        sums = []
        for name in ("all", "deleted"):
            own = np.frombuffer(b"".join(map(zstandard.decompress, table[name].to_pylist())), np.uint32)
            sums.append(np.bincount(at, own).astype(np.uint32))
        rest = sums[0] - sums[1]
        facts = [(sums[0] > 0).sum(), sums[0].sum(), (rest > 0).sum(), rest.sum()]
        size = len(table)
        return pa.table({
            "shard": pa.array([*table["shard"].to_pylist(), None], pa.int64()),
            "kind": pa.array([table["kind"][0].as_py()] * (size + 1), pa.int32()),
            "bucket": pa.array([table["bucket"][0].as_py()] * (size + 1), pa.int32()),
            "all": pa.array([*(zstandard.compress(part.tobytes(), 1) for part in np.split(sums[0][at], ends)), None], pa.binary()),
            "deleted": pa.array([*(zstandard.compress(part.tobytes(), 1) for part in np.split(sums[1][at], ends)), None], pa.binary()),
            "facts": pa.array([None] * size + [list(map(int, facts))], pa.list_(pa.int64())),
        })

    schema = "shard long, kind int, bucket int, `all` binary, deleted binary, facts array<long>"
    return asked.groupBy("kind", "bucket").applyInArrow(total, schema)


def with_counts(packed: DataFrame, answered: DataFrame) -> DataFrame:
    """Shards with the corpus counts of their words and pairs."""
    parts = F.sort_array(F.collect_list(F.struct("kind", "bucket", "all", "deleted"))).alias("parts")
    gathered = answered.where("shard IS NOT NULL").groupBy("shard").agg(parts)
    return packed.join(gathered, "shard")


@dataclass
class Model:
    """What scoring needs beside the counts: totals and mixture weights."""

    vocabulary: int
    tokens: int
    weights: np.ndarray | None = None

    def parts(self, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> list[np.ndarray]:
        """The three probabilities that are mixed, from counts."""
        smoothed = (word + 1) / (self.tokens + self.vocabulary + 1)
        return [smoothed, word / max(self.tokens, 1), pair / np.maximum(before, 1)]


def context_bucket(before: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency share their weights: 0, 1, 2-3, 4-7, ..."""
    return np.minimum(np.ceil(np.log2(before + 1)), 31).astype(np.int64)


def counted(row: dict, hashes: WordHashes, buckets: int) -> tuple[Shard, dict[str, np.ndarray]]:
    """A shard and the corpus counts of its distinct words and pairs."""
    shard, counts = Shard(row["content"], hashes), {}
    for kind, keys in ((0, shard.words), (1, shard.pairs)):
        order, _ = bucket_order(keys, buckets)
        for name, column in zip(COUNTS[2 * kind : 2 * kind + 2], ("all", "deleted"), strict=True):
            values = np.frombuffer(b"".join(zstandard.decompress(part[column]) for part in row["parts"] if part["kind"] == kind), np.uint32)
            counts[name] = np.empty(len(keys), np.float64)
            counts[name][order] = values
    return shard, counts


def learn_weights(equipped: DataFrame, rest: Model, buckets: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights per context bucket, by expectation maximisation.

    The held-out tokens enter as a table of how often each combination of
    context bucket and probability ratios (to a quarter of a binary logarithm)
    occurs; its size does not grow with the corpus.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found = WordHashes(), Counter()
        for batch in batches:
            for at in range(batch.num_rows):
                shard, counts = counted(batch.slice(at, 1).to_pylist()[0], hashes, buckets)
                use = shard.role == 2
                word = (counts["words_all"] - counts["words_deleted"])[shard.word_at[use]]
                before = (counts["words_all"] - counts["words_deleted"])[shard.before_at[use]]
                pair = (counts["pairs_all"] - counts["pairs_deleted"])[shard.pair_at[use]]
                smoothed, *others = rest.parts(word, before, pair)
                with np.errstate(divide="ignore"):
                    ratios = [np.where(p > 0, np.round(4 * np.log2(p / smoothed)), ZERO).astype(np.int64) for p in others]
                rows, sizes = np.unique(np.stack([context_bucket(before), *ratios]), axis=1, return_counts=True)
                found.update(dict(zip(map(tuple, rows.T.tolist()), sizes.tolist(), strict=True)))
        if found:
            columns = [*zip(*found, strict=True), list(found.values())]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["context", "one", "two", "n"])

    table = equipped.mapInArrow(cells, "context long, one long, two long, n long")
    rows = np.array(table.groupBy("context", "one", "two").agg(F.sum("n")).collect(), np.float64).reshape(-1, 4)
    ratios = np.stack([np.ones(len(rows)), *(np.where(rows[:, i] == ZERO, 0, 2 ** (rows[:, i] / 4)) for i in (1, 2))], axis=1)
    weights = np.full((32, 3), 1 / 3)
    weights[0] = 0.5, 0.5, 0.0  # an unseen context says nothing
    for context in range(32):
        own = rows[:, 0] == context
        for _ in range(rounds if own.any() else 0):
            share = ratios[own] * weights[context]
            share *= (rows[own, 3] / share.sum(axis=1))[:, None]
            # One more token for the smoothed part keeps every word possible.
            weights[context] = (share.sum(axis=0) + [1, 0, 0]) / (share.sum() + 1)
    return weights


def scored(
    docs: DataFrame,
    *,
    training: Column,
    held_out: Column,
    id: str = "doc_id",
    text: str = "text",
    shard_chars: int = 4_000_000,
    bucket_shards: int = 4,
) -> DataFrame:
    """Log10 probability of each whole text under the model learned from the
    `training` documents: `id, n_tokens, n_known, train_tokens, base_score,
    score`.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end per document. `held_out` marks the training documents that serve to
    learn the mixture; their counts are part of the final model. `base_score`
    uses smoothed word frequencies alone. Null and empty texts are one end
    token. Every row gives one row, whatever its identifier; other columns are
    ignored, and an empty table gives no rows.

    A task holds one shard of about `shard_chars` characters, or the requests
    of one bucket, which are about as many as `bucket_shards` shards make.
    """
    packed = written(shards(docs, id=id, text=text, training=training, held_out=held_out, shard_chars=shard_chars), "shards")
    buckets = packed.count() // bucket_shards + 1
    answered = written(answers(requests(packed, buckets)), "counts")
    facts = answered.where("shard IS NULL AND kind = 0")
    total = facts.agg(*(F.coalesce(F.sum(F.col("facts")[i]), F.lit(0)) for i in range(4))).first()
    model, rest = Model(*total[:2]), Model(*total[2:])
    equipped = written(with_counts(packed, answered), "counted-shards")
    model.weights = learn_weights(equipped, rest, buckets)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(batch.num_rows):
                shard, counts = counted(batch.slice(at, 1).to_pylist()[0], hashes, buckets)
                word, before = (counts["words_all"][place] for place in (shard.word_at, shard.before_at))
                parts = model.parts(word, before, counts["pairs_all"][shard.pair_at])
                mixed = sum(p * w for p, w in zip(parts, model.weights[context_bucket(before)].T, strict=True))
                starts = np.cumsum(shard.lengths) - shard.lengths
                sums = [np.add.reduceat(values, starts) for values in ((word > 0).astype(np.int64), np.log10(parts[0]), np.log10(mixed))]
                columns = [shard.ids, shard.lengths, sums[0], [model.tokens] * len(starts)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column, pa.int64()) for column in columns), pa.array(sums[1]), pa.array(sums[2])],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return equipped.mapInArrow(
        score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is under a model of the corpus. A
    seventh of the documents, chosen by identifier, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    part = fold("doc_id", 7)
    found = scored(docs, training=F.coalesce(part != 2, F.lit(True)), held_out=F.coalesce(part == 3, F.lit(False)))
    return found.select(F.col("id").alias("doc_id"), (fold("id", 7) == 2).alias("held_out"), *found.columns[1:])
