"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows.

Every table holds odd rows: null and empty texts, repeated rows, ties, a very
long text, and a column whose name the operator uses itself.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from sentinela.llm import bpe, language, mixing, neighbours, ngrams, packing, pii, resampling, rules, simhash, words
from sentinela.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, quality string, uses string, ids string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(80)]
    made = [" ".join(draw.choices(words, k=draw.randint(12, 60))) for _ in range(60)]
    near = [made[0] + " more", made[1].replace(" ", "\n", 3), made[2] * 2]
    return [*made, *near, made[5], made[5], "", None, " \t\n", "one", "A b\x1c 12's  don't\n\n x", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 8 else f"s{i % 3}", "q", "u", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], "s0", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_languages_are_learned_and_textless_rows_undetermined(spark):
    # Made-up languages that differ in their letters.
    draw = random.Random(1)
    make = {"xx": "abcde", "yy": "defgh", "zz": "ijklm"}
    rows = [(i, lang, "".join(draw.choices(make[lang] + " ", k=120)), "old")
            for i, lang in enumerate(list(make) * 60)]
    df = spark.createDataFrame([*rows, (900, "xx", None, ""), (901, None, "12 34", "")], "id long, l string, t string, score string")
    net = language.train(language.training_sample(df.where("id % 4 <> 2"), "t", "l", "id", 30), steps=60)
    found = {r["id"]: r for r in language.identify_languages(df, net, "t", ("id",)).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([found[i]["lang_pred"] == lang for i, lang, *_ in held_out]) > 0.95
    assert {found[i]["lang_pred"] for i in (900, 901)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    empty = df.limit(0)
    assert language.identify_languages(empty, language.train([]), "t", ("id",)).count() == 0


def test_mixing_meets_targets_and_overlapping_sources_share(spark, docs):
    mix = mixing.plan_mix(docs)
    size = mixing.text_size("text")
    used = mixing.use_counts(docs, mix)
    assert used.count() == docs.count() and used.agg(F.max("uses")).first()[0] <= 3
    taken = dict(used.groupBy("source").agg(F.sum(size * F.col("uses"))).collect())
    for r in mix.sources.collect():
        assert abs(taken[r["source"]] - r["target"]) <= max(30, 0.3 * r["target"])
    # 100 words shared by both sources serve the one that has nothing else.
    given = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, 3)
    assert given == {("a",): 100, ("a", "b"): 100}
    assert mixing.quotas({"a": 10, "b": 90}, {"a": 1, "b": 1}, 100, 3) == {"a": 30, "b": 70}
    assert mixing.use_counts(docs.limit(0), mixing.plan_mix(docs.limit(0))).count() == 0


def test_one_very_long_document_keeps_no_source_from_its_target(spark):
    # Made-up sources; the first has 60 short documents and a long one, some documents lack an id, one belongs to two sources.
    rows = [(i, "w " * 100, ["a"], 7) for i in range(60)] + [(60, "w " * 20_000, ["a"], 7)]
    rows += [(i, "w " * (1 + i % 90), [["b"], ["c"], ["c", "b"]][i % 3], 7) for i in range(100, 700)]
    rows += [(None, f"x{i} " * 10, ["b"], 7) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source array<string>, uses int")
    mix = mixing.plan_mix(df)
    used = mixing.use_counts(df, mix).select(F.explode("source").alias("s"), (F.size("source") == 1).alias("own"), "doc_id", "uses",
                                             (mixing.text_size("text") * F.col("uses")).alias("taken")).collect()
    assert max(r["uses"] for r in used) <= 3
    targets = {r["source"]: r["target"] for r in mix.sources.collect()}
    assert abs(sum(r["taken"] for r in used if r["s"] == "a") - targets["a"]) <= 0.02 * targets["a"]
    both = sum(r["taken"] for r in used if r["s"] in "bc" and (r["own"] or r["s"] == "b"))
    assert abs(both - targets["b"] - targets["c"]) <= 0.02 * (targets["b"] + targets["c"])
    assert df.where("doc_id is null").select(mixing._place("doc_id", "text", 1)).distinct().count() == 200


def test_words_of_a_long_text_are_hashed_in_spans(monkeypatch):
    texts = [b"one two", b"", b"x" * 300 + b" two " * 50]
    whole = words.Words(texts).hashes
    monkeypatch.setattr(words, "SPAN_BITS", 5)
    assert (words.Words(texts).hashes == whole).all() and len(set(whole.tolist())) == 3


def test_rule_counts_equal_brute_force(docs):
    judged = rules.judge_quality(docs, rules.fit_rules(docs))
    for r in judged.join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i: i + 5])] > 1 for j in range(i, i + 5)}
        assert [r[c] for c in rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert judged.count() == docs.count()


def test_good_votes_outweigh_single_bad_ones():
    good, one_bad, bad = 0, 0, 0
    for rule in range(len(rules.RULES)):
        good, bad = good + 3**rule, bad + 2 * 3**rule
        one_bad += (2 if rule == 6 else 1) * 3**rule
    found = rules.quality_of_patterns({good: 900, one_bad: 30, bad: 100})
    assert found[good] > 0.9 and found[one_bad] > 0.5 > found[bad]


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(words)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, texts):
    found = simhash.near_duplicates(docs).select("id", simhash.as_hex("fingerprint"), "component_id").collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    for i, fingerprint, component in found:
        assert i is None or (fingerprint, component) == (f"{prints[i]:016x}", group[i])
    assert len(found) == docs.count() and simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_leaves_bring_close_words_together():
    draw = np.random.default_rng(4)
    words = draw.integers(0, 2**63, 3000, dtype=np.uint64)
    close = words ^ (np.uint64(1) << draw.integers(0, 21, 3000, dtype=np.uint64))
    tree = simhash.VantageTree(simhash.segment(words, 0), 1, 50, 0)
    places = [set(zip(*(a.tolist() for a in tree.route(simhash.segment(w, 0))), strict=True)) for w in (words, close)]
    assert tree.leaves > 20 and {row for row, _ in places[0] & places[1]} == set(range(3000))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200) if i != 120], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {
        (i, 0 if i <= 120 else 121) for i in range(201)}


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 8)).round(1)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (None, [1.0] * 8)]
    found = neighbours.nearest(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    exact = vectors.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        scores = {i: float(np.einsum("i,i->", exact[q], exact[i])) for i in range(300) if i != q}
        best = sorted(scores.values(), reverse=True)[:5]
        assert np.allclose([got[q, k + 1][1] for k in range(5)], best)
        assert all(np.isclose(scores[got[q, k + 1][0]], got[q, k + 1][1]) for k in range(5))


def test_backoff_scores_equal_brute_force(docs, texts):
    docs = docs.where("doc_id < 40").dropDuplicates(["doc_id"])
    words = {i: WORD.findall(t or "") for i, t in enumerate(texts) if i < 40}
    grams = {i: [Counter(tuple(w[j: j + n]) for j in range(len(w) - n + 1)) for n in (1, 2, 3)] for i, w in words.items()}
    total = sum(map(len, words.values()))
    every = [sum((g[n] for g in grams.values()), Counter()) for n in range(3)]
    for r in ngrams.backoff_scores(docs).collect():
        w, log = words[r["doc_id"]], 0.0
        rest = [every[n] - grams[r["doc_id"]][n] for n in range(3)]
        for j in range(len(w)):
            score = max(rest[0][w[j],], 0.5) / total
            for n in (2, 3):
                if j + 1 >= n:
                    gram = tuple(w[j + 1 - n: j + 1])
                    score = min(1, rest[n - 1][gram] / max(1, rest[n - 2][gram[:-1]])) if rest[n - 1][gram] else 0.4 * score
            log += np.log(score)
        assert r["n_words"] == len(w) and np.isclose(r["log_score"], log)


def test_token_ids_equal_the_library_and_decode(docs, vocabulary):
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.ranks_of(vocabulary), special_tokens={})
    encoded = bpe.encode(docs.withColumn("same", F.coalesce("text", F.lit(""))), vocabulary)
    rows = bpe.decode_rows(encoded, vocabulary).join(encoded.select("doc_id", "ids").distinct(), "doc_id").collect()
    assert encoded.count() == docs.count() and rows
    for r in rows:
        assert bytes(r["text"]).decode() == r["same"]
        assert np.frombuffer(r[-1], "<u4").tolist() == library.encode_ordinary(r["same"])


def test_pieces_are_joined_in_little_memory():
    pieces = [b"", b"ab", b"c", b"defg"]
    numbers = np.random.default_rng(1).integers(0, 4, 2_000_000)
    joiner = bpe.Pieces(pieces)
    tracemalloc.start()
    try:
        joined, ends = joiner.join(numbers)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert joined.tobytes() == b"".join(map(pieces.__getitem__, numbers.tolist())) and ends[-1] == len(joined)
    # Beside the result there are a few numbers for each piece, but none for each byte.
    assert most < len(joined) + 30 * len(numbers)


def test_very_long_runs_are_encoded_whole(vocabulary):
    encoder, table = bpe.WordEncoder(vocabulary), bpe.token_bytes(vocabulary)
    for run in (" " * 2_000_000, "\n \t" * 300_000, "a" * 300_000):
        assert bpe.decode(encoder[run], table) == run.encode()


def test_packed_rows_hold_every_token_once(docs, vocabulary):
    parts = {}
    for r in packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, length=64).collect():
        ids, positions = (np.frombuffer(r[c], "<u4") for c in ("ids", "position_ids"))
        assert len(ids) == 64 and r["n_tokens"] == r["cu_seqlens"][-1]
        for doc, start, a, b in zip(r["doc_ids"], r["doc_offsets"], r["cu_seqlens"], r["cu_seqlens"][1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, {})[start] = ids[a:b].tobytes()
    for r in bpe.encode(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary).collect():
        assert b"".join(b for _, b in sorted(parts.get(r["doc_id"], {}).items())) == bytes(r["ids"])


def test_languages_are_learned_from_all_parts_of_a_text(spark):
    df = spark.createDataFrame([(i, "xx", "a" * 3000 + "b" * 3000 + "c" * 3000) for i in range(60)], "id long, l string, t string")
    pieces = [t for t, _ in language.training_sample(df, "t", "l", "id", 60)]
    assert {len(t) for t in pieces} == {2000} and set(b"".join(pieces)) == set(b"abc")
    assert {len(t) for t, _ in language.training_sample(df, "t", "l", "id", 60, piece=10_000)} == {9000}


def test_best_fit_takes_the_fullest_row():
    assert [sorted(r) for r in packing.best_fit([6, 5, 4, 3, 2], 10)] == [[0, 2], [1, 3, 4]]


# Made-up personal data for the test; no such address, card or number is in use.
PHONE = "+1 (068) 555-2748"


def test_personal_data_by_patterns_and_by_links(spark):
    first = f"Call {PHONE} or me@mail.example.com, card 4111 1111 1111 1111, host 10.0.0.1."
    again = f"{first} Again: 1 (068) 555-2748. Order 5555444433332222."
    df = spark.createDataFrame([(i, again if i % 2 else f"{first} {PHONE}") for i in range(2000)] + [(9000, None), (9001, "")], "doc_id long, text string")
    field = pii.fit_field(df)
    rows = {r["doc_id"]: r for r in pii.personal_data(df, field).collect()}
    assert [rows[1][f"n_{k}"] for k in pii.KINDS] == [1, 1, 1, 1] and rows[9000]["spans"] == rows[9001]["spans"] == ""
    start = again.index("1 (068) 555-2748. Order")
    assert set(rows[1]["spans"].split(",")) - set(rows[1]["base"].split(",")) == {f"phone:{start}:{start + 16}"}
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(df, field).collect()}
    assert masked[1] == "Call <phone> or <email>, card <card>, host <ip>. Again: <phone>. Order 5555444433332222."
    assert masked[9000] is None


def added(spark, texts):
    """The spans that the field adds to the pattern spans, by text, with potentials fitted on these texts alone."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.personal_data(df, pii.fit_field(df)).collect()}
    return [sorted(texts[i][int(a):int(b)] for _, a, b in (s.split(":") for s in set(found[i]["spans"].split(",")) - set(found[i]["base"].split(","))))
            for i in range(len(texts))]


@pytest.mark.parametrize("times", [1, 3, 10, 40])
def test_personal_data_is_found_however_often_it_is_repeated(spark, times):
    bare = PHONE.lstrip("+")
    texts = [f"Call {PHONE}." + f" Again: {bare}, order 5555444433332222." * times] * 200
    assert added(spark, texts)[0] == [bare] * times


def test_personal_data_does_not_depend_on_the_number_of_documents(spark):
    # A card number with a mistyped digit, and one that shares only its first half with a card.
    texts = ["Card 4111 1111 1111 1111, again 4111 1111 1111 1171.", "Card 4111 1111 1111 1111, order 4111 1111 2345 6780."]
    assert added(spark, texts) == added(spark, texts * 1000)[:2] == [["4111 1111 1111 1171"], []]


def test_short_numbers_and_unfinished_addresses_are_linked(spark):
    # Made-up numbers and addresses.
    cases = [("+12345678", "12345678"), ("+45 12 34 56 78", "12 34 56 78"), ("+1 (068) 555-2748", "555-2748"),
             ("10.20.30.40", "10-20-30-40"), ("anna.berg@firma.example", "Anna.Berg@firma")]
    texts = [f"Reach {full}, again ({again}). Order 87654321, other@firma" for full, again in cases]
    texts.append("Reach +12345678, again 87654321 12345678")
    assert added(spark, texts) == [[again] for _, again in cases] + [["12345678"]]


def test_a_text_without_an_id_links_others(spark, monkeypatch):
    # Three bits apart each, so the first and the last are linked only through the one without an id.
    bits = {"a": 0b0, "b": 0b111, "c": 0b111111}
    df = spark.createDataFrame([(7, bits["a"]), (None, bits["b"]), (9, bits["c"]), (10, 0xFFF << 40)], "id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: df)
    found = {r["fingerprint"]: r["component_id"] for r in simhash.near_duplicates(df).collect()}
    assert found == {bits["a"]: 7, bits["b"]: 7, bits["c"]: 7, 0xFFF << 40: 10}


def test_large_ids_stay_exact_beside_a_null(spark):
    ids = [2**53 + 1, 2**53 + 2, None]
    df = spark.createDataFrame([(i, f"Call {PHONE}") for i in ids], "doc_id long, text string").coalesce(1)
    field = pii.fit_field(df)
    judged = rules.judge_quality(df, rules.fit_rules(df))
    copies = simhash.fingerprints(df, "doc_id", "text", 4).withColumnRenamed("id", "doc_id")
    for found in (pii.personal_data(df, field), pii.mask_personal_data(df, field), judged, copies):
        assert {r["doc_id"] for r in found.collect()} == set(ids) and found.schema["doc_id"].dataType.simpleString() == "bigint"


def test_many_numbers_that_start_alike_find_their_mates_in_time(monkeypatch):
    draw = random.Random(3)
    # Made-up numbers; every second one repeats the one before with a mistyped digit.
    names, fixed = [], []
    for _ in range(3000):
        number = "1234567" + "".join(draw.choices("0123456789", k=8))
        at = draw.randrange(7, 15)
        names += [number, number[:at] + str((int(number[at]) + draw.randrange(1, 10)) % 10) + number[at + 1:]]
        fixed += [3, -1]
    compared = []
    likeness = pii._likeness
    monkeypatch.setattr(pii, "_likeness", lambda a, b: compared.append(1) or likeness(a, b))
    best = {b if fixed[b] < 0 else a: n for a, b, n in sorted(pii._links(names, fixed), key=lambda link: link[2])}
    # 14 of 15 digits agree, be it with the number before or with another one that happens to be as close.
    assert len(best) == 3000 and min(best.values()) >= 3 * 14 - 2 * 15
    assert len(compared) < 50 * len(names)


@pytest.mark.parametrize("sorted_cost", [0, 500, 10**9])
def test_numbers_that_start_alike_find_the_most_similar_of_all(monkeypatch, sorted_cost):
    draw = random.Random(4)
    # Made-up numbers of several lengths with few different digits, so that the closest mates differ in several places.
    names = list(dict.fromkeys(
        draw.choice(["", "12345678"]) + "".join(draw.choices("0123", k=draw.randrange(1, 9))) + draw.choice(["1234567", "0123"])
        for _ in range(1500)))
    fixed = [draw.choice([-1, 2, 3]) for _ in names]
    expected = set()
    alike = {}
    for i, name in enumerate(names):
        for key in pii._keys(name):
            alike.setdefault(key, []).append(i)
    for members in alike.values():
        known = [k for k in members if fixed[k] >= 0]
        for i in (i for i in members if fixed[i] < 0):
            mate = max(known, key=lambda k: (pii._likeness(names[i], names[k]), -k)) if known else members[0]
            if i != mate and (n := pii._likeness(names[i], names[mate])) > 0:
                expected.add((min(i, mate), max(i, mate), n))
    monkeypatch.setattr(pii, "SORTED", sorted_cost)
    assert len(expected) > 300 and pii._links(names, fixed) == sorted(expected)


def test_resampling_prefers_texts_like_the_good_ones(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("abcdefgh" if i % 2 else "stuvwxyz", k=40)), "old") for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, draw string")
    found = resampling.resample(df, df.where("doc_id % 2 = 1 and doc_id < 200").select("doc_id"), share=0.4).collect()
    chosen = [r["doc_id"] for r in found if r["selected"]]
    assert len(found) == 401 and len(chosen) == 160 and all(i % 2 for i in chosen)
