"""Spelling groups against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sentinela.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell", [60_000, 40])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 8)
    draw = random.Random(2)
    counts: Counter[str] = Counter()
    for _ in range(60):
        word = "".join(draw.choices("abcdefgé", k=draw.randint(6, 10)))
        counts[word] += draw.choice([1, 3, 40, 500])
        for _ in range(6):
            at = draw.randrange(len(word))
            counts[word[:at] + draw.choice(["", "x", "ab", word[at] + "é"]) + word[at + 1:]] += draw.choice([1, 2, 3, 30])
    counts |= {"a" * 5000: 2, "a" * 5001: 30, "bbbbbbb": 400, "bbbbbbc": 30, "bbbbbcc": 3, "abbbbbb": 400}
    rows = [(w, "old") for w, n in counts.items() for _ in range(n)]
    found = spelling.spelling_groups(spark.createDataFrame([*rows, (None, "old")], "word string, form string"))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    mates = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(m, key=lambda v: (-words[v], v), default=None) for w, m in mates.items()}
    form = {w: f if f and words[f] >= 10 * words[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(mates[w]), words.get(form[w])) for w, n in words.items()}
    assert {tuple(r) for r in found.collect()} == expected
    assert any(form[w] and root(w) != form[w] for w in words)


def test_runs_of_letters_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "Été à Köln: ABC÷x, 1a"), (2, None), (3, "")], "id long, text string")
    runs = [r["word"] for r in spelling.letter_runs(df).collect()]
    assert runs == ["Été", "à", "köln", "abc÷x", "a"]
    assert spelling.spelling_groups(spelling.letter_runs(df.limit(0))).collect() == []
