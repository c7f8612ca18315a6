"""The corpus operators on small rows against plain statements of what they
compute. All texts are made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from embudo.llm import exact_dedup, language_model, near_dedup, packing, tokens, vector_dedup
from embudo.llm.components import components
from embudo.llm.language_id import identified, learn_dictionaries
from embudo.llm.tool_calls import levels, linked_calls, problems
from embudo.llm.toxicity import Network, learn, toxicity

DOCS = "doc_id long, text string, id string, digest string"
WORDS = "river stone cloud amber quiet lantern meadow copper thistle harbor willow ember".split()


def docs_of(spark, rows):
    """Documents with two further columns whose names clash with inner ones."""
    return spark.createDataFrame([(number, text, "x", "y") for number, text in rows], DOCS)


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = prose(1, 6000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, long + " end"), (6, "one two"), (7, "ONE two"), (8, long), (9, "é 日本 \x1c|")]
    return docs_of(spark, rows)


@pytest.fixture(scope="module")
def no_docs(spark):
    return docs_of(spark, [])


def test_exact_copies(spark, odd_docs, no_docs):
    found = {row.id: (row.keep_id, row.group_size) for row in exact_dedup.exact_copies(odd_docs).collect()}
    assert found[1] == found[2] == (2, 2) and found[4] == found[8] == (8, 2)
    assert all(found[i] == (i, 1) for i in (3, 5, 6, 7, 9))
    assert exact_dedup.exact_copies(no_docs).collect() == []
    kept = exact_dedup.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns and {row.doc_id for row in kept.collect()} == {2, 3, 5, 6, 7, 8, 9}


def test_texts_that_only_share_a_digest_stay_apart(spark):
    docs = docs_of(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")])
    found = exact_dedup.exact_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert {row.id: (row.keep_id, row.group_size) for row in found.collect()} == {1: (3, 2), 3: (3, 2), 2: (2, 1), 4: (4, 1)}


def test_exact_state_goes_on_from_its_folder(spark, tmp_path):
    def arrive(rows):
        docs = docs_of(spark, rows)
        exact_dedup.arrivals(docs, id="doc_id", text="text", digest=exact_dedup.sha256).write.mode("append").parquet(f"{tmp_path}/in")

    for rows, expected in (([(1, "a"), (2, "b")], {1: 1, 2: 1}), ([(5, "a"), (3, "c")], {5: 2, 2: 1, 3: 1})):
        arrive(rows)
        schema = spark.read.parquet(f"{tmp_path}/in").schema
        groups = exact_dedup.follow(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/state")
        assert {row.keep_id: row.group_size for row in groups.collect()} == expected


@pytest.mark.parametrize("without", [exact_dedup.without_copies, near_dedup.without_near_copies])
def test_copies_go_by_row_where_identifiers_repeat(spark, no_docs, without):
    a, b, c, d, e = (prose(seed, 60) for seed in range(10, 15))
    rows = [(1, a), (1, a), (2, b), (3, b), (2, c), (3, d), (None, e), (None, e), (None, a)]
    kept = [(row.doc_id, row.text) for row in without(docs_of(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (3 if without is exact_dedup.without_copies else 2, b), (2, c), (3, d), (None, e)], key=str)
    assert without(no_docs).collect() == []


def shingles(text):
    found = near_dedup.words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copies_match_all_pairs(spark, no_docs):
    rows = [(i, prose(i // 4, 120) if i % 4 == 0 else prose(i // 4, 120 - i % 4)) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "one two"), (103, "One TWO"), (104, prose(0, 120))]
    sets = {number: shingles(text) for number, text in rows}
    least = {number: number for number in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = near_dedup.near_copies(docs_of(spark, rows)).collect()
    assert {row.id: row.component_id for row in found} == least
    assert {row.id: row.n_shingles for row in found} == {number: len(item) for number, item in sets.items()}
    assert near_dedup.near_copies(no_docs).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    assert {row.id: row.component_id for row in components(links).collect()} == {**dict.fromkeys(range(21), 0), 50: 50, 51: 50}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 5)), min_size=1, max_size=9))
def test_cuts_cost_as_little_as_any(steps):
    ends, penalties = np.cumsum([step for step, _ in steps]).tolist(), [cost for _, cost in steps]

    def cost(cuts):
        starts = [0, *cuts[:-1]]
        if any(end - start > 8 for start, end in zip(starts, cuts, strict=True)):
            return math.inf
        return sum(8 - (end - start) + penalties[ends.index(end)] for start, end in zip(starts, cuts, strict=True))

    every = (cost([*part, ends[-1]]) for size in range(len(ends)) for part in combinations(ends[:-1], size))
    assert cost(packing.choose_cuts(ends, penalties, 8)) == min(every)


def test_packing_covers_every_id_once(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    whole = {row.doc_id: [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2] for row in odd_docs.collect()}
    pieces = sorted(packing.packed(odd_docs, path, window=256).collect(), key=lambda row: (row.doc_id, row.start))
    joined, used = {}, Counter()
    for row in pieces:
        joined.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
        used[row.sequence_id] += row.length
    assert joined == whole and max(used.values()) <= 256
    assert packing.packed(no_docs, path).collect() == []


def test_tokens_match_the_library_and_decode(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file("byte_bpe_50k.json")
    tokenizer, vocabulary = Tokenizer.from_file(path), tokens.Vocabulary(path)
    texts = ["a  b   c \n\n x\t y", "<|endoftext|> hi<|endoftext|>", "don't 123 ½   ", "aaaaaaaaaaaaa hahahahaha 😀", " \x85 y"]
    for text, ids in zip(texts, tokens.Encoder(vocabulary).encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.decode(ids, vocabulary).decode() == text
    back = tokens.decoded(tokens.encoded(odd_docs, path), path)
    assert {row.id: row.text for row in back.collect()} == {row.doc_id: row.text or "" for row in odd_docs.collect()}
    assert tokens.encoded(no_docs, path).collect() == []


def test_language_of_unseen_texts(spark, no_docs):
    speech = {"xa": "karo mindel sutra vanel tibor", "xb": "œlle grunt phast wrick tromb"}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(speech[lang].split(), k=30))
    learned = spark.createDataFrame([(make(lang, i), lang) for i in range(20) for lang in speech] + [(None, "xa"), ("a", None)], "text string, lang string")
    dictionaries = learn_dictionaries(learned)
    rows = [(1, make("xa", 99)), (2, make("xb", 98)), (3, None), (4, "12 !?"), (5, "")]
    found = docs_of(spark, rows).select("doc_id", identified(F.col("text"), dictionaries).alias("f")).collect()
    assert {row.doc_id: (row.f.lang, row.f.rejected) for row in found} == {
        1: ("xa", False), 2: ("xb", False), 3: ("und", True), 4: ("und", True), 5: ("und", True),
    }
    assert learn_dictionaries(no_docs.withColumn("lang", F.lit("xa"))) == {}


def test_long_texts_in_two_languages_are_rejected(spark):
    parts = {"xa": "ka ro min del su tra va nel ti bor".split(), "xb": "œl gru phast wri ck tro mb eil shu ght".split()}
    make = lambda lang, seed, count: " ".join("".join(word) for word in zip(*[iter(random.Random(seed).choices(parts[lang], k=3 * count))] * 3, strict=True))
    learned = spark.createDataFrame([(make(lang, i, 60), lang) for i in range(40) for lang in parts], "text string, lang string")
    rows = [(1, make("xa", 99, 400)), (2, make("xb", 98, 400)), (3, make("xa", 97, 220) + " " + make("xb", 96, 180))]
    found = docs_of(spark, rows).select("doc_id", identified(F.col("text"), learn_dictionaries(learned)).alias("f")).collect()
    assert {row.doc_id: row.f.rejected for row in found} == {1: False, 2: False, 3: True}


def test_toxicity_of_unseen_texts(spark):
    toxic = lambda i: i % 4 == 0
    text = lambda i: prose(i, 60) + (" zork " + prose(i + 1, 20) + " zorkish" if toxic(i) else "")
    docs = docs_of(spark, [(i, text(i)) for i in range(240)] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(160)] + [(900, 1), (5000, None)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity(F.col("text"), learn(docs, labels)).alias("score")).collect()
    right = [(row.score >= 0.5) == toxic(row.doc_id) for row in scored if 160 <= row.doc_id < 240]
    assert sum(right) >= 76 and all(row.score < 0.5 for row in scored if row.doc_id >= 900)
    unlabelled = learn(docs, labels.where("toxic = 0"))
    assert max(unlabelled.scores(["zork", None])) < 0.5


def test_network_gradients():
    network, random_numbers = Network(), np.random.default_rng(1)
    x = random_numbers.standard_normal((3, 5, 8)).astype(np.float32)
    mask, y, weight = np.array([[1] * 5, [1] * 3 + [0] * 2, [1] + [0] * 4], np.float32), np.array([1, 0, 1.0]), np.ones(3)
    network.p = {name: value.astype(np.float64) for name, value in network.p.items()}
    x = x.astype(np.float64)

    def loss():
        p = 1 / (1 + np.exp(-network.forward(x, mask)))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    grad, _ = network.gradients(x, mask, y, weight)
    for name in ("Wf", "Ub", "v", "o", "cf"):
        at = tuple(size // 2 for size in network.p[name].shape)
        network.p[name][at] += 1e-2
        above = loss()
        network.p[name][at] -= 2e-2
        assert (above - loss()) / 2e-2 == pytest.approx(grad[name][at], rel=0.05, abs=1e-4)
        network.p[name][at] += 1e-2


def test_language_model_counts_and_gain(spark, no_docs):
    rows = [(i, "the red fox runs far . " * (1 + i % 5)) for i in range(60)] + [(60, None), (61, ""), (62, "new WORDS the")]
    held = lambda i: i >= 50
    found = language_model.scored(docs_of(spark, rows), training=F.col("doc_id") < 50, held_out=F.col("doc_id") % 5 == 0).collect()
    counts = Counter(word for i, text in rows if not held(i) for word in [*near_dedup.words(text), None])
    total, size = sum(counts.values()), len(counts)
    for row in found:
        own = [*near_dedup.words(dict(rows)[row.id]), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in own))
    assert sum(row.score - row.base_score for row in found if 50 <= row.id < 60) > 10
    assert language_model.scored(no_docs, training=F.lit(True), held_out=F.lit(False)).collect() == []


def test_vectors_match_all_pairs(spark):
    numbers = np.random.default_rng(2)
    centres = numbers.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.12 * numbers.standard_normal(16) * (i % 3)).tolist() for i in range(600)]
    rows = [(i, vector, i % 30 % 4) for i, vector in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [math.nan] * 16, 1), (1003, vectors[0], None), (1004, [None, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {row.id: (row.n_links, row.component_id) for row in vector_dedup.near_vectors(table, leaf_size=40).collect()}
    units, labels = np.array(vectors), np.array([row[2] for row in rows[:600]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    links = np.array([found[i][0] for i in range(600)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum()
    assert all(found[i] == (0, i) for i in range(1000, 1005))
    assert vector_dedup.near_vectors(table.limit(0)).collect() == []


def test_tool_calls(spark):
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "additionalProperties": False}
    assert problems({"q": "a", "n": 1}, schema) == [] and len(problems({"n": True, "z": 1}, schema)) == 3
    calls = [(1, 0, "b", "f", '{"q": "é", "n": 1}', ["a"]), (1, 2, "a", "f", "{", []), (1, 3, "x", "g", "{}", ["y"]), (1, 4, "y", "f", '{"q":""}', ["x"]), (1, 5, None, "f", "{}", None)]
    results = [(1, 5, "a", "ok"), (1, 6, "a", "later"), (1, 7, "b", None), (2, 1, "a", "elsewhere")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, depends_on array<string>")
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    found = sorted(linked_calls(calls, results, {"f": schema}).collect(), key=lambda row: row.position)
    assert [(row.call_id, row.level, row.result) for row in found] == [("a", 0, "ok"), ("b", 1, None), ("x", None, None), ("y", None, None)]
    assert found[1].arguments == '{"n":1,"q":"é"}' and found[1].problems == []
    assert found[0].problems == ["arguments: not JSON"] and "cyclic dependency" in found[2].problems
    assert linked_calls(calls.limit(0), results, {}).collect() == []


def test_calls_of_a_long_chain_are_all_ordered(spark):
    rows = [(1, f"c{i}", [f"c{i - 1}", f"c{i // 2}", "gone"] if i else None) for i in range(3000)] + [(2, "a", ["a"]), (2, "b", ["a"]), (2, "c", ["c0"])]
    found = levels(spark.createDataFrame(rows, "conv_id long, call_id string, depends_on array<string>")).collect()
    expected = {(1, f"c{i}"): i for i in range(3000)} | {(2, "a"): None, (2, "b"): None, (2, "c"): 0}
    assert {(row.conv_id, row.call_id): row.level for row in found} == expected


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
