"""Hard negatives for contrastive training: for an anchor vector and each of its
best matches of the same label, the best matches of other labels that score a
little lower.

Vectors are scaled to integers, and scores are exact integer inner products. They
come from matrix products in single precision, one for each of several small
primes: residues are small enough that no product rounds. The Chinese remainder
theorem gives the signed score from its residues.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.llm.common import written

EXACT = 1 << 24
"""Single precision holds all integers up to this one."""
LONGEST = 1 << 52
"""Squared length up to which scores and their hundredfold are exact."""


def primes_for(size: int, bound: int) -> list[int]:
    """Primes whose residues keep a product of `size` components exact in single
    precision, enough of them to tell apart all scores from -bound to bound."""
    found, product = [], 1
    candidate = 2 * isqrt(EXACT // max(size, 1)) - 1
    while product <= 4 * bound + 4:
        candidate -= 1
        if candidate < 3:
            raise ValueError(f"vectors of {size} components are too long for single precision")
        if all(candidate % other for other in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
    return found


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The residues nearest to zero, in place."""
    values -= prime * np.rint(values / np.float32(prime))
    return values


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """An integer matrix modulo each prime, in single precision."""
    halves = ((matrix + prime // 2) % prime - prime // 2 for prime in primes)
    return [half.astype(np.float32) for half in halves]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of the rows of two matrices, given by their residues."""
    digits: list[np.ndarray] = []
    total, weight = None, 1
    for i, prime in enumerate(primes):
        digit = centred(left[i] @ right[i].T, prime)
        for earlier, digit_before in zip(primes, digits, strict=False):
            digit -= digit_before
            centred(digit, prime)
            inverse = pow(earlier, -1, prime)
            digit *= inverse if 2 * inverse < prime else inverse - prime
            centred(digit, prime)
        digits.append(digit)
        part = digit.astype(np.int64) * np.int64(weight if weight < 1 << 63 else 0)
        total = part if total is None else total + part
        weight *= prime
    return total


class Best:
    """The best `keep` rows for each window of each anchor, among those seen."""

    def __init__(self, anchors: int, windows: int, keep: int):
        self.keep, self.windows = keep, windows
        self.slot = np.empty(0, np.int64)
        self.id, self.score = np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = np.full((anchors, windows), np.iinfo(np.int64).min)

    def add(self, anchor: np.ndarray, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        slot = np.concatenate([self.slot, anchor * self.windows + window])
        ids, scores = np.concatenate([self.id, ids]), np.concatenate([self.score, scores])
        order = np.lexsort((ids, -scores, slot))
        slot = slot[order]
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(starts, np.diff(starts, append=len(slot)))
        kept = order[place < self.keep]
        self.slot, self.id, self.score = slot[place < self.keep], ids[kept], scores[kept]
        last = place == self.keep - 1
        self.least.flat[slot[last]] = scores[order[last]]


def search(rows: DataFrame, anchors: DataFrame, *, same_label: bool, keep: int, bound: int, group: int = 8192) -> DataFrame:
    """`anchor, slot, id, score`: for each window of each anchor, rows with a
    score in it; the best `keep` of all rows are among them.

    `rows` has `id, label, size, vector`, and `anchors` also `low` and `high`, the
    ends of the windows. Anchors are dealt to groups of about `group`, and rows to
    parts; a task reads one group, then streams through one part.
    """
    spark = rows.sparkSession
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = -(-anchors.count() // group) or 1
    parts = max(1, tasks // groups)
    columns = ["size", "group", "part", "id", "label", "vector", "low", "high"]
    none = F.array().cast("array<long>")
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    held = rows.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).cast("int"))
    held = held.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    held = held.withColumns({"low": none, "high": none})
    key = ["size", "group", "part"]
    dealt = asked.select(F.lit(0).alias("kind"), *columns).unionByName(held.select(F.lit(1).alias("kind"), *columns))
    dealt = dealt.repartition(tasks, *key).sortWithinPartitions(*key, "kind")

    def matrix(part: pa.RecordBatch, size: int) -> np.ndarray:
        return np.frombuffer(b"".join(part["vector"].to_pylist()), np.int32).reshape(-1, size).astype(np.int64)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, ready = None, [], None

        def result() -> pa.RecordBatch:
            best, ids = ready[0], ready[1]
            anchor, slot = np.divmod(best.slot, best.windows)
            return pa.RecordBatch.from_arrays(list(map(pa.array, (ids[anchor], slot, best.id, best.score))), ["anchor", "slot", "id", "score"])

        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in (*key, "kind")])
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)], strict=True):
                part, (*own, kind), size = batch.slice(start, end - start), keys[start].tolist(), int(keys[start][0])
                if own != current:
                    if ready:
                        yield result()
                    current, waiting, ready = own, [], None
                if kind == 0:
                    waiting.append(part)
                    continue
                if not waiting and not ready:
                    continue  # no anchor has vectors of this size
                if not ready:
                    primes = primes_for(size, bound)
                    table = pa.Table.from_batches(waiting)
                    low, high = (np.array(table[name].to_pylist(), np.int64) for name in ("low", "high"))
                    left = residues(np.concatenate([matrix(item, size) for item in waiting]), primes)
                    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
                    ready, waiting = (Best(len(ids), low.shape[1], keep), ids, labels, low, high, left, primes), []
                best, ids, labels, low, high, left, primes = ready
                for at in range(0, part.num_rows, 2048):
                    tile = part.slice(at, 2048)
                    right, tile_ids, tile_labels = residues(matrix(tile, size), primes), tile["id"].to_numpy(), tile["label"].to_numpy()
                    for first in range(0, len(ids), 512):
                        some = slice(first, first + 512)
                        scores = exact_scores([item[some] for item in left], right, primes)
                        fits = (labels[some, None] == tile_labels) == same_label
                        if same_label:
                            fits &= ids[some, None] != tile_ids
                        for window in range(best.windows):
                            least = np.maximum(low[some, window], best.least[some, window])
                            a, b = np.nonzero(fits & (scores >= least[:, None]) & (scores <= high[some, window, None]))
                            if len(a):
                                best.add(a + first, window, tile_ids[b], scores[a, b])
        if ready:
            yield result()

    return dealt.mapInArrow(select, "anchor long, slot long, id long, score long")


def scaled(vectors: DataFrame, *, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """`id, label, size, vector, length`: each component times `scale`, rounded
    down, as bytes of 32-bit integers, and the squared length of that."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, group, item in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                values = np.floor(np.array([np.nan if x is None else x for x in item], np.float64) * scale)
                length = float(values @ values)
                if len(values) and length <= LONGEST:  # false for components that are no numbers
                    rows.append((number, group, len(values), values.astype(np.int32).tobytes(), int(length)))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["id", "label", "size", "vector", "length"])

    known = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    known = known.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    return known.mapInArrow(convert, "id long, label long, size long, vector binary, length long")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    `anchors` is a condition on the identifier, named `id`. An anchor's positives
    are the `positives` rows of its label with the highest scores; the negatives
    of each are the `negatives` best rows of other labels whose score is between
    the two percentages of the positive's. Of equal scores the smaller identifier
    comes first.

    Rows take no part if the identifier, label or vector is null, if a component
    is null or not finite, or if the scaled vector is longer than 2^26. Vectors of
    different size are not compared. Identifiers must be unique. An empty table
    gives no rows; other columns are ignored.
    """
    rows = written(scaled(vectors, id=id, vector=vector, label=label, scale=scale), "scaled-vectors")
    bound = rows.agg(F.max("length")).first()[0] or 0
    rows = rows.drop("length")
    asked = rows.where(anchors)
    lowest, highest = (F.array(F.lit(end).cast("long")) for end in (-LONGEST, LONGEST))
    order = [F.col("score").desc(), F.col("id")]
    by_anchor, by_slot = Window.partitionBy("anchor").orderBy(*order), Window.partitionBy("anchor", "slot").orderBy(*order)

    near = search(rows, asked.withColumns({"low": lowest, "high": highest}), same_label=True, keep=positives, bound=bound)
    near = near.withColumn("place", F.row_number().over(by_anchor)).where(F.col("place") <= positives)
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    near = written(near, "positives")

    # A window is empty where there is no positive or none could be a share of it.
    slots = F.sequence(F.lit(0), F.lit(positives - 1))

    def hundredth(slot: Column, share: int, more: int, otherwise: int) -> Column:
        score = F.get("near.score", slot)
        rest = score % 100
        whole = ((score - rest) / 100).cast("long") * share
        return F.when(score >= 0, whole + ((rest * share + more) / 100).cast("long")).otherwise(otherwise)

    windows = asked.join(near, asked["id"] == near["anchor"]).withColumns({
        "low": F.transform(slots, lambda slot: hundredth(slot, percent[0], 99, 1)),
        "high": F.transform(slots, lambda slot: hundredth(slot, percent[1], 0, 0)),
    })
    found = search(rows, windows.drop("anchor", "near"), same_label=False, keep=negatives, bound=bound)
    found = found.withColumn("rank", F.row_number().over(by_slot)).where(F.col("rank") <= negatives)
    positive = F.element_at("near", F.col("slot").cast("int") + 1)
    return found.join(near, "anchor").select(
        F.col("anchor").alias("anchor_id"), positive["id"].alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
