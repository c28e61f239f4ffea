"""Spelling variants against a plain comparison of all words."""

import random

import pytest

from zoneflow.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_forms(counts, factor):
    """word -> (form, root, n_near), by comparing every word with every other."""
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in best.items() if counts[v] >= factor * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), len(near[w])) for w in counts}


def vocabulary(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def test_forms_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abné") for _ in range(draw.randint(1, 7))) for _ in range(700)}
    counts = {word: draw.choice([2, 3, 25, 30, 400, 5000]) for word in words}
    found = {r["word"]: r for r in spelling.spelling_forms(vocabulary(spark, counts)).collect()}
    assert {w: (r["form"], r["root"], r["n_near"]) for w, r in found.items()} == plain_forms(counts, 10)
    assert all(r["n"] == counts[w] and r["form_n"] == counts.get(r["form"]) for w, r in found.items())
    assert any(r["root"] != r["form"] is not None for r in found.values())


def test_very_long_words_and_letters_outside_the_basic_plane(spark):
    long = "ab" * 40000
    counts = {long: 50, long[:500] + long[501:]: 2, "\U0001f600letters": 40, "\U0001f601letters": 3, "alone": 9}
    found = {r["word"]: r["form"] for r in spelling.spelling_forms(vocabulary(spark, counts)).collect()}
    assert found[long[:500] + long[501:]] == long
    assert found["\U0001f601letters"] == "\U0001f600letters"
    assert found["alone"] is None


def test_null_and_empty_words_and_tables(spark):
    assert spelling.spelling_forms(vocabulary(spark, {None: 5, "": 7})).collect() == []
    texts = spark.createDataFrame([(None,), ("",), ("ÀBC dÉf-ghi×j ŝx",)], "text string")
    runs = [r[0] for r in texts.select(spelling.letter_runs(texts["text"])).collect()]
    assert runs == [None, [], ["Àbc", "dÉf", "ghi×j", "x"]]


@pytest.mark.parametrize("least, expected", [(2, {"letters": 2}), (1, {"letters": 2, "another": 1})])
def test_vocabulary_keeps_long_frequent_words(spark, least, expected):
    words = spark.createDataFrame([("letters",), ("letters",), ("another",), ("short",), ("short",), (None,)], "word string")
    assert {r["word"]: r["n"] for r in spelling.count_words(words, least=least).collect()} == expected
