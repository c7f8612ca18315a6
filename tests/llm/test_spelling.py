"""Spelling variants against a comparison of all pairs. Words are made up."""

import random
from collections import Counter

from embudo.llm.spelling import signatures, spelling_variants, word_counts, words_of


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, times=2):
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= times * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    random_ = random.Random(4)
    words = {"".join(random_.choices("abeé", k=random_.randint(1, 7))) for _ in range(400)}
    counts = {word: random_.choice([1, 2, 3, 4, 8, 16, 40]) for word in words}
    counts |= {"letter" + "x" * i: 3**i for i in range(9)}  # a chain of nine forms
    table = spark.createDataFrame([(word, n, "other") for word, n in counts.items()], "word string, n int, form string")
    assert {tuple(row) for row in spelling_variants(table).collect()} == expected(counts)
    assert spelling_variants(table.limit(0)).collect() == []


def test_words_one_letter_apart_share_a_signature():
    random_ = random.Random(5)
    for _ in range(3000):
        word = "".join(random_.choices("abcdeé", k=random_.randint(1, 12)))
        at = random_.randint(0, len(word))
        for other in (word[:at] + "e" + word[at:], word[:at] + "e" + word[at + 1 :]):
            if other != word:
                assert set(signatures(word)) & set(signatures(other)), (word, other)


def test_word_counts(spark):
    texts = [None, "", "Abcde fghij,ABCDE\nabcde1abcd", "ÉCOLEs école " * 3, "× ÷ 12 🙂", "fghij fghij", "longword " * 5000]
    docs = spark.createDataFrame([(text, "w") for text in texts], "text string, word string").repartition(3)
    plain = Counter(word for text in texts for word in words_of(text or ""))
    found = {row.word: row.n for row in word_counts(docs).collect()}
    assert found == {word: n for word, n in plain.items() if len(word) >= 5 and n >= 3}
    assert found == {"abcde": 3, "fghij": 3, "Écoles": 3, "école": 3, "longword": 5000}
    assert word_counts(docs.limit(0)).collect() == []
