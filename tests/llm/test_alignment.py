"""Aligned tokens against the tokenizers' own libraries and a plain search for overlaps, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from sentinela.llm import alignment

TEXTS = ["a▁b", "  a  b ", " ", "", None, "\n\n a\x00b", "<|endoftext|> <s>x", "x" * 3000, "日本語 テキスト é́", "a" + " " * 5000 + "b",
         "same words", "same words"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinrstlé,.1", k=draw.randint(1, 9))) for _ in range(200)]
    return [*TEXTS, *(draw.choice([" ", "\n"]).join(draw.choices(words, k=draw.randint(1, 400))) for _ in range(40)), "long text " * 20_000]


def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    at, found = 0, []
    for number, held in tokens:
        found.append((number, at, at + len(held)))
        at += len(held)
    return found


def plainly(texts: list[str | None], byte_level: str, pieces: str) -> list[tuple[str, int, int, list[tuple[int, int]]]]:
    """(groups, A tokens, B tokens, linked id pairs) of every text."""
    a, b = tokenizers.Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    decode = {c: n for c, n in zip(alignment._byte_characters(), alignment._byte_characters().values(), strict=True)}
    found = []
    for text in texts:
        raw = f" {text}".encode()
        one = spans([(i, bytes(decode[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids])
        names = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        two = spans([(i, bytes([int(n[3:5], 16)]) if n.startswith("<0x") else n.replace("▁", " ").encode()) for i, n in names])
        if not text or b"".join(bytes([int(n[3:5], 16)]) if n.startswith("<0x") else n.replace("▁", " ").encode() for _, n in names) != raw:
            found.append(("", 0, 0, []))
            continue
        groups, start = [], 0
        for end in sorted({e for *_, e in one} & {e for *_, e in two}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (one, two))
                          if len(raw) < 50_000 else "")
            start = end
        links, j = [], 0
        for i, s, e in one:
            while two[j][2] <= s:
                j += 1
            k = j
            while k < len(two) and two[k][1] < e:
                links.append((two[k][0], i))
                k += 1
        found.append((";".join(groups), len(one), len(two), links))
    return found


def test_figures_equal_a_plain_search_for_overlaps(spark, texts, files):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    pair = alignment.read_pair(*files)
    rows = {r["doc_id"]: r for r in alignment.alignment_figures(df, pair).collect()}
    groups = {r["doc_id"]: r["groups"] for r in alignment.aligned_groups(df, pair).collect()}
    expected = plainly(texts, *files)
    counts = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (b, _), n in counts.items():
        most[b] = max(most[b], n)
    assert len(rows) == len(groups) == len(texts)
    for i, (written, n_a, n_b, links) in enumerate(expected):
        row = rows[i]
        assert (row["n_a"], row["n_b"], row["n_links"]) == (n_a, n_b, len(links))
        assert row["count_sum"] == sum(counts[k] for k in links)
        assert row["n_best"] == sum(counts[k] == most[k[0]] for k in links)
        assert row["n_groups"] == (written.count(";") + 1 if links else 0)
        assert row["groups_sha256"] == (hashlib.sha256(groups[i].encode()).hexdigest() if links else "")
        if len(texts[i] or "") < 50_000:
            assert groups[i] == written
    assert alignment.alignment_figures(df.limit(0), pair).collect() == []


def test_long_texts_are_cut_where_both_end_a_token(files, texts, monkeypatch):
    pair = alignment.read_pair(*files)
    whole = [b";".join(p.groups for p in parts) for parts in alignment.align_whole(texts[12:20], pair)]
    monkeypatch.setattr(alignment, "parts_of", lambda text, limit=50: [p for p in _cut(text, 50)])
    assert [b";".join(p.groups for p in parts) for parts in alignment.align_whole(texts[12:20], pair)] == whole


_cut = alignment.parts_of
