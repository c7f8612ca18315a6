"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Many universal hash functions each
give the smallest hash of the set; documents that agree on a whole band of these
minima are candidates. Candidates are compared by signature, then confirmed on
their full sets, and linked documents form connected components.

Documents with equal sets are one node from the start, so copies cost nothing.
Within a bucket, every document is first compared with the bucket's smallest
document only; most buckets are one component after that. What remains are
buckets that hold several components: there, documents of different components
are compared with each other, in blocks of bounded size that give only the links
which join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import join_groups, read_table, with_row_keys, words, written
from embudo.llm.components import components

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's `size`-word shingles. A
    text with fewer words is one shingle; one without words has none."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(size, len(each))
    combined = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        combined = (combined ^ each[i : len(each) - width + 1 + i]) * MIX
        combined ^= combined >> np.uint64(29)
    return np.unique(combined)


class Signatures:
    """Minima of `count` universal hash functions over shingle sets."""

    def __init__(self, count: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = random.integers(0, 2**63, count, dtype=np.uint64)

    def of(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of 32-bit minima per set; no set may be empty."""
        out = np.empty((len(sets), len(self.factors)), np.uint32)
        start = 0
        while start < len(sets):  # about 16,000 hashes at a time stay in the processor's cache
            end, held = start + 1, len(sets[start])
            while end < len(sets) and held + len(sets[end]) <= 16_384:
                held += len(sets[end])
                end += 1
            joined = np.concatenate(sets[start:end])
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets[start : end - 1]], dtype=np.int64)]).astype(np.int64)
            for k, (factor, offset) in enumerate(zip(self.factors, self.offsets, strict=True)):
                out[start:end, k] = np.minimum.reduceat(joined * factor + offset, bounds) >> np.uint64(32)
            start = end
        return out


def signatures(docs: DataFrame, *, id: str, text: str, shingle: int, hashes: int) -> DataFrame:
    """Per document: `id, n_shingles, set_key` (equal for equal sets) and
    `minima`, the signature as bytes. Documents without words have null keys."""
    schema = "id long, n_shingles long, set_key binary, minima binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, family = WordHashes(), Signatures(hashes)
        for batch in batches:
            sets = [shingle_set(item.as_py(), shingle, known) for item in batch.column(1)]
            full = [s for s in sets if len(s)]
            rows = iter(family.of(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "minima"],
            )

    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(sign, schema)


def buckets(signed: DataFrame, *, bands: int, rows: int) -> DataFrame:
    """`band, bucket, id` for each band of each signature; equal bands share a bucket."""
    width = 4 * rows
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("minima", i * width + 1, width)) for i in range(bands)))
    return signed.select(F.posexplode(keys).alias("band", "bucket"), "id")


def share_enough(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sets is at least `percent` hundredths of
    their union, and not empty."""
    if min(len(one), len(other)) * 100 < percent * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(one) + len(other) - common)


def confirmed(pairs: DataFrame, texts: DataFrame, *, shingle: int, percent: int, per_task: int = 200) -> DataFrame:
    """Those of the pairs `a, b` whose full shingle sets have an intersection of
    at least `percent` hundredths of their union. `texts` has `doc, text`.

    A document b that occurs in many pairs is dealt to several tasks, with at
    most `per_task` of its pairs in each.
    """
    uses = pairs.groupBy("b").count()
    dealt = pairs.join(uses, "b").select(
        "a", "b", F.pmod(F.xxhash64("a"), F.ceil(F.col("count") / per_task)).cast("int").alias("part")
    )
    left = dealt.join(texts, dealt["a"] == texts["doc"]).select("b", "part", "a", "text")
    spread = uses.select("b", F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / per_task).cast("int") - 1)).alias("part"))
    right = spread.join(texts, spread["b"] == texts["doc"]).select("b", "part", F.lit(None).cast("long").alias("a"), "text")
    grouped = left.unionByName(right).repartition("b", "part").sortWithinPartitions("b", "part", F.col("a").asc_nulls_first())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, current, centre = WordHashes(), None, None
        for batch in batches:
            found = []
            for b, a, content in zip(*(batch.column(name).to_pylist() for name in ("b", "a", "text")), strict=True):
                own = shingle_set(content, shingle, known)
                if a is None:
                    current, centre = b, own
                elif b == current and share_enough(own, centre, percent):
                    found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"]
                )

    return grouped.mapInArrow(compare, "a long, b long")


def joining_links(
    mixed: DataFrame, signed: DataFrame, texts: DataFrame, *, shingle: int, percent: int, band_rows: int,
    block: int = 512, block_shingles: int = 2_000_000,
) -> DataFrame:
    """Links `a, b` that join different components within a bucket.

    `mixed` has `band, bucket, id, component_id` of buckets with several components.
    A bucket of many or long documents is divided into blocks; each pair of blocks
    is one group, which holds its texts. There, documents of similar signature are
    compared on their full sets, most similar first, unless links found before
    have joined their components: a group gives fewer links than it has documents.
    A pair that shares several buckets is compared in the first band in which it
    agrees only.
    """
    rows = mixed.join(signed.select("id", "minima", "n_shingles"), "id")
    blocks = F.greatest(F.count("*") / block, F.sum("n_shingles") / block_shingles)
    sizes = rows.groupBy("bucket").agg(F.ceil(blocks).cast("int").alias("blocks"))
    placed = rows.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "component_id", "minima"
    )
    placed = placed.join(texts, placed["id"] == texts["doc"]).drop("doc")

    def join_up(table: pa.Table) -> pa.Table:
        ids, own, content = table["id"].to_numpy(), table["own"].to_numpy(), table["text"]
        band, i, j = (table[name][0].as_py() for name in ("band", "i", "j"))
        minima = np.frombuffer(b"".join(table["minima"].to_pylist()), np.uint32).reshape(len(ids), -1)
        _, parts = np.unique(table["component_id"].to_numpy(), return_inverse=True)
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        # Five standard deviations below the threshold, no link is missed.
        share = percent / 100
        least = share - 5 * (share * (1 - share) / minima.shape[1]) ** 0.5
        similar = []
        for at in left:
            rest = right[(parts[right] != parts[at]) & ((i != j) | (right > at))]
            equal = minima[rest] == minima[at]
            shares = equal.mean(axis=1)
            near = shares >= least
            first = equal[near].reshape(near.sum(), minima.shape[1] // band_rows, band_rows).all(axis=2).argmax(axis=1)
            close = first == band
            similar += zip((-shares[near][close]).tolist(), [int(at)] * int(close.sum()), rest[near][close].tolist(), strict=True)

        known, sets, links = WordHashes(), {}, []
        for _, one, other in sorted(similar):
            if parts[one] == parts[other]:
                continue
            for at in (one, other):
                if at not in sets:
                    sets[at] = shingle_set(content[at].as_py(), shingle, known)
            if share_enough(sets[one], sets[other], percent):
                links.append((ids[one], ids[other]))
                parts[parts == parts[other]] = parts[one]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return placed.groupBy("bucket", "i", "j").applyInArrow(join_up, "a long, b long")


def near_copies(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    percent: int = 80,
    bands: int = 25,
    rows: int = 5,
) -> DataFrame:
    """Components of near-duplicate documents: `id, n_shingles, component_id`
    for every document, where component_id is the smallest identifier that can
    be reached over links, its own included.

    Words are runs of characters between ASCII white space, with A-Z in lower
    case. Two documents are linked when the intersection of their sets of
    `shingle`-word sequences is at least `percent` hundredths of the union. The
    default bands miss a link at 80 hundredths with a chance of 1 in 20,000.

    Null, empty and wordless texts link with nothing. Rows that repeat an
    identifier are one document, as are all rows without identifier. An empty
    table gives no rows; other columns are ignored.
    """
    signed = written(signatures(docs, id=id, text=text, shingle=shingle, hashes=bands * rows), "signatures")
    shared = signed.where("set_key IS NOT NULL AND id IS NOT NULL")
    nodes = written(
        shared.groupBy("set_key").agg(F.min("id").alias("id"), F.min_by("minima", "id").alias("minima"), F.first("n_shingles").alias("n_shingles")),
        "sets",
    )

    places = written(buckets(nodes, bands=bands, rows=rows), "buckets")
    centres = places.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("size")).where("size > 1")
    crowded = written(places.join(centres, "bucket"), "crowded")
    # The whole corpus is shuffled once, to fetch the texts that are compared.
    wanted = crowded.select(F.col("id").alias("doc")).distinct().hint("merge")
    texts = docs.select(F.col(id).alias("doc"), F.col(text).alias("text")).join(wanted, "doc", "left_semi")
    texts = written(texts, "texts")
    stars = written(crowded.where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "pairs")
    links = written(confirmed(stars, texts, shingle=shingle, percent=percent), "confirmed")
    found = components(links)

    joined = crowded.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    mixed = joined.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    mixed = written(joined.join(mixed.where("low < high"), "bucket").select("band", "bucket", "id", "component_id"), "mixed")
    more = joining_links(mixed, nodes, texts, shingle=shingle, percent=percent, band_rows=rows)
    more = written(more, "confirmed")
    if not more.isEmpty():
        found = components(links.unionByName(more))

    part = nodes.select("set_key", F.col("id").alias("node")).join(
        found.withColumnRenamed("id", "node"), "node", "left"
    )
    part = part.select("set_key", F.coalesce("component_id", "node").alias("component_id"))
    return signed.join(part, "set_key", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row of each component, with all columns: the one with the smallest
    identifier. Rows are told apart even if they share an identifier or have
    none; a row with an identifier goes before one without."""
    keyed = with_row_keys(docs, "_embudo_row")
    found = near_copies(keyed, id="_embudo_row", text=text, percent=percent)
    ids = keyed.select(F.col("_embudo_row").alias("row"), F.col(id).alias("doc"))
    members = written(found.join(ids, found["id"] == ids["row"]).select("row", "doc", "component_id"), "members")
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row"))
    groups = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1")
    groups = written(groups.select("component_id", F.col("first.row").alias("kept"), "size"), "groups")
    dropped = join_groups(members, groups, "component_id", "size", members.count()).where("row <> kept")
    return keyed.join(dropped.select(F.col("row").alias("_embudo_row")), "_embudo_row", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their five-word
    sequences, and which document of each group stays."""
    found = near_copies(read_table(spark, tables_dir, "documents"), percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
