"""Personal data found by patterns and a skip-chain conditional random field.

Patterns with checks find the certain spans: e-mail addresses, IP addresses,
card numbers and phone numbers.  Texts also repeat such data in another dress:
a phone number without its plus sign, a card number with a mistyped digit.
Every run of digits and every word with an at sign is a token of a conditional
random field with the labels below.  Tokens with the same digits or the same
address are one variable, so it doesn't matter how often a document repeats
them.  Variables next to each other share a chain potential, and similar ones
anywhere in the document share a skip potential that favours one label for
both; each is linked directly to the most similar one that a pattern found.
Loopy message passing carries what the patterns know along these links until
the labels settle, and a token that becomes certain enough is added.  Pattern
spans are fixed and always stay.

The shape and chain potentials are shares counted from the pattern labels of all
documents, mixed in fixed proportions with what holds without any count, so they
don't depend on the number of documents.  The skip potential follows from the
digits that two tokens share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.batches import by_size, tidy, with_text_ids

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    # A run of digits is tried from its start only; starting later in it can't match better.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What may be personal data in another dress: digits with separators, or a word with an at sign.
NUMBER = re.compile(r"\+?(?:\((?=[0-9]+\)[\x20.-]?[0-9]))?[0-9](?:[\x20().-]{0,2}[0-9])*")
ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)*")
#: An open number has at least as many digits, and numbers with the same last ones are alike: local numbers have seven.
MIN_DIGITS = 7
#: Up to so many pairs of numbers are compared without arrays.
FEW = 100
#: Pairs compared at once, which bounds memory.
COMPARED = 1 << 22
#: Sorting a number takes about as long as comparing so many pairs of digits.
SORTED = 500
#: Share of personal data that the patterns are taken to miss.
MISSED = 0.02
#: What the patterns miss is taken to look like their matches in this share of cases, else like any other token;
#: likewise, neighbours follow the counted agreement in this share of cases, else chance.
COUNTED = 0.5
#: A token must reach this probability of one kind to be added.
CERTAIN = 0.8
#: Message passing ends when no log-probability moves by more than this.
SETTLED = 1e-3

Span = tuple[int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = digits_of(found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _emails(text: str) -> list[Span]:
    """Local part, at sign and host with a dot, searched outwards from each at sign."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (host := HOST.match(text, at + 1)):
            free = host.end()
            spans.append((start, free))
        at = text.find("@", max(at + 1, free))
    return spans


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost matches of each kind that don't overlap; matches that fail their check are dropped."""
    found = {"email": _emails(text)}
    for kind, pattern in PATTERNS.items():
        found[kind] = [m.span() for m in pattern.finditer(text) if _holds(kind, m.group())]
    return found


@dataclass
class Tokens:
    """Spans with their pattern's kind (-1: open) and variable; the variables' labels (-1: open), shapes and skip links."""

    spans: list[Span]
    found: list[int]
    places: list[int]
    fixed: np.ndarray
    shapes: list[str]
    links: list[tuple[int, int, int]]


def _name(token: str) -> str:
    """What equal tokens share: the address in lower case, or the digits."""
    return token.lower().strip(".") if "@" in token else digits_of(token)


def _keys(name: str) -> list[str]:
    """Variables that share a key are alike: same local part, same ending, or same first or second half of as many digits."""
    if "@" in name:
        return [name[: name.index("@") + 1]]
    half = len(name) // 2
    return [f"end {name[-MIN_DIGITS:]}"] * (len(name) >= MIN_DIGITS) + [
        f"{len(name)} start {name[:half]}", f"{len(name)} rest {name[half:]}"] * (len(name) >= 12)


def _likeness(one: str, other: str) -> int:
    """Digits that agree, counted from the end, less two for each that differs.

    Unlike numbers share a digit by chance once in ten cases, so ten to this
    power are the odds that both are the same number.  Addresses with the same
    local part count as much as the shortest numbers.
    """
    if "@" in one:
        return MIN_DIGITS
    pairs = list(zip(reversed(one), reversed(other), strict=False))
    return 3 * sum(a == b for a, b in pairs) - 2 * len(pairs)


def _closest(own: np.ndarray, found: np.ndarray) -> list[tuple[int, int]]:
    """For each row of digits in ``own``: agreeing digits and place of the most similar row in ``found``, the first of equals.

    Rows that agree in all but ``d`` places are equal once the right ``d`` places
    are left out.  So for d = 0, 1, ... every choice of places is left out in
    turn and equal rows are looked up in sorted order, which takes time in
    proportion to the rows, however many start alike.  Rows are compared one by
    one where that is less work.  Both ways find the same.  Pairs no more alike
    than by chance (see :func:`_likeness`) are of no interest: (0, -1).
    """
    width = own.shape[1]
    best, rest = [(0, -1)] * len(own), np.arange(len(own))
    # Places where all rows agree can't tell them apart.
    free = np.flatnonzero((found != found[0]).any(axis=0) | (own != found[0]).any(axis=0))
    for d in range(min(len(free), (width - 1) // 3) + 1):
        if not len(rest):
            break
        if comb(len(free), d) * (len(rest) + len(found)) * SORTED > len(rest) * len(found) * len(free):
            step = max(COMPARED // len(found), 1)
            for some in (rest[i: i + step] for i in range(0, len(rest), step)):
                agree = np.full((len(some), len(found)), width - len(free), np.int32)
                for c in free:
                    agree += own[some, c][:, None] == found[:, c]
                for i, k, n in zip(some, agree.argmax(axis=1), agree.max(axis=1), strict=True):
                    best[i] = (int(n), int(k))
            break
        mates = np.full(len(rest), len(found))
        for kept in combinations(free, len(free) - d):
            if not kept:
                mates[:] = 0
                break
            known, first = np.unique(_joined(found[:, kept]), return_index=True)
            wanted = _joined(own[np.ix_(rest, kept)])
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            mates = np.where(known[at] == wanted, np.minimum(mates, first[at]), mates)
        for i, k in zip(rest, mates, strict=True):
            if k < len(found):
                best[i] = (width - d, int(k))
        rest = rest[mates == len(found)]
    return best


def _joined(digits: np.ndarray) -> np.ndarray:
    """Each row of digits as one value."""
    return np.ascontiguousarray(digits).view(f"S{digits.shape[1]}").ravel()


def _endings(names: list[str], size: int) -> np.ndarray:
    """The last ``size`` digits of each name as a row of character codes."""
    return np.frombuffer("".join(n[-size:] for n in names).encode(), np.uint8).reshape(-1, size)


def _mates(names: list[str], own: list[int], known: list[int]) -> dict[int, int]:
    """For each open variable in ``own`` the most similar one in ``known``, all of one key; of equals the first in the text.

    Variables without a mate that is more alike than by chance are left out.
    """
    if "@" in names[known[0]]:
        return dict.fromkeys(own, known[0])
    if len(own) * len(known) <= FEW:
        return {i: max(known, key=lambda k: (_likeness(names[i], names[k]), -k)) for i in own}
    best: dict[int, tuple[int, int]] = {}
    # Numbers are compared over the length of the shorter one.
    for size in sorted({len(names[i]) for i in (*own, *known)}):
        longer, same = [i for i in own if len(names[i]) > size], [i for i in own if len(names[i]) == size]
        for some, found in ((same, [k for k in known if len(names[k]) >= size]),
                            (longer, [k for k in known if len(names[k]) == size])):
            if some and found:
                closest = _closest(_endings([names[i] for i in some], size), _endings([names[k] for k in found], size))
                for i, (agree, k) in zip(some, closest, strict=True):
                    if k >= 0:
                        best[i] = max(best.get(i, (0, 0)), (3 * agree - 2 * size, -found[k]))
    return {i: -k for i, (likeness, k) in best.items() if likeness > 0}


def _links(names: list[str], fixed: list[int]) -> list[tuple[int, int, int]]:
    """Each open variable with the most similar found one of each key, or with the key's first where none is found.

    The third number is their likeness; pairs that are no more alike than by chance aren't linked.
    """
    alike: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        for key in _keys(name):
            alike.setdefault(key, []).append(i)
    links = set()
    for members in alike.values():
        known = [i for i in members if fixed[i] >= 0]
        if len(known) == len(members):
            continue
        own = [i for i in members if fixed[i] < 0]
        mates = _mates(names, own, known) if known else dict.fromkeys(own, members[0])
        links |= {(min(i, mate), max(i, mate)) for i, mate in mates.items() if i != mate}
    return [(a, b, n) for a, b in sorted(links) if (n := _likeness(names[a], names[b])) > 0]


def _open_spans(text: str) -> Iterator[Span]:
    """What may be personal data; digits between spaces are numbers of their own if each has enough of them."""
    for m in NUMBER.finditer(text):
        words = [(m.start() + w.start(), m.start() + w.end()) for w in re.finditer(r"[^\x20]+", m.group())]
        if all(len(digits_of(text[a:b])) >= MIN_DIGITS for a, b in words):
            yield from words
        elif len(digits_of(m.group())) >= MIN_DIGITS:
            yield m.span()
    if "@" in text:
        yield from (m.span() for m in ADDRESS.finditer(text))


def tokens_of(text: str, known: dict[str, list[Span]]) -> Tokens:
    """Pattern spans and all other tokens in order of their start, and the variables they stand for."""
    spans = sorted((a, b, k) for k, kind in enumerate(KINDS) for a, b in known[kind])
    taken = np.zeros(len(text) + 1, np.int8)
    for a, b, _ in spans:
        taken[a:b] = 1
    spans += [(a, b, -1) for a, b in _open_spans(text) if not taken[a:b].any()]
    spans.sort()
    variables: dict[str, int] = {}
    places, fixed, shapes = [], [], []
    for a, b, kind in spans:
        token = text[a:b]
        i = variables.setdefault(_name(token), len(variables))
        if i == len(fixed):
            fixed.append(-1)
            shapes.append("at" if "@" in token else f"{len(digits_of(token))}{'.' * (token.count('.') == 3)}")
        fixed[i] = kind if fixed[i] < 0 else fixed[i]
        places.append(i)
    return Tokens([s[:2] for s in spans], [s[2] for s in spans], places, np.array(fixed, np.int64), shapes,
                  _links(list(variables), fixed))


@dataclass
class Field:
    """Potentials: log-chance of each shape per label (kinds, then none), and the pull of equal labels on neighbours."""

    shapes: dict[str, np.ndarray]
    chain: float

    def labels(self, tokens: Tokens) -> np.ndarray:
        """(variables, labels): probabilities after loopy message passing along chain and skip links."""
        labels = len(KINDS) + 1
        prior = np.log(np.array([MISSED / len(KINDS)] * len(KINDS) + [1 - MISSED]))
        unseen = np.full(labels, -np.log(labels))
        own = np.stack([self.shapes.get(s, unseen) + prior for s in tokens.shapes])
        known = np.flatnonzero(tokens.fixed >= 0)
        own[known] = -50
        own[known, tokens.fixed[known]] = 0
        # All places of a variable together weigh as much as one.
        times = Counter(tokens.places)
        beside = Counter((min(p), max(p)) for p in pairwise(tokens.places) if p[0] != p[1])
        pairs = [(a, b, self.chain * n / max(times[a], times[b])) for (a, b), n in beside.items()]
        pairs += [(a, b, n * np.log(10)) for a, b, n in tokens.links]
        ends = np.array([p[:2] for p in pairs], int).reshape(-1, 2)
        pull = np.expm1([p[2] for p in pairs] * 2)[:, None]
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), labels))
        belief = own
        # Enough for a message to cross the whole text, should it never settle.
        for _ in range(2 * len(own) + 100):
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            sent = np.log(out.sum(axis=1, keepdims=True) + pull * out)
            # Half of the old message stays, so that loops don't swing.
            sent = (messages + sent - sent.max(axis=1, keepdims=True)) / 2
            moved = np.abs(sent - messages).max(initial=0)
            messages, belief = sent, own.copy()
            np.add.at(belief, target, messages)
            if moved < SETTLED:
                break
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def find_personal_data(text: str, field: Field) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Spans by patterns, and these together with what the field adds."""
    if "@" not in text and not ANY_DIGIT.search(text):
        return {k: [] for k in KINDS}, {k: [] for k in KINDS}
    base = pattern_spans(text)
    every = {kind: list(spans) for kind, spans in base.items()}
    tokens = tokens_of(text, base)
    if min(tokens.found, default=0) < 0 <= max(tokens.found):
        chances = field.labels(tokens)
        for span, kind, i in zip(tokens.spans, tokens.found, tokens.places, strict=True):
            if kind < 0 and chances[i, :-1].max() >= CERTAIN:
                every[KINDS[int(chances[i, :-1].argmax())]].append(span)
    return base, {kind: sorted(spans) for kind, spans in every.items()}


ANY_DIGIT = re.compile("[0-9]")


def fit_field(df: DataFrame, text: str = "text") -> Field:
    """Potentials counted over all texts: how each label's tokens look, and how often neighbours agree."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in by_size(frames, "t", 8 << 20):
            for t in frame["t"]:
                if "@" not in t and not ANY_DIGIT.search(t):
                    continue
                tokens = tokens_of(t, pattern_spans(t))
                fixed = tokens.fixed.tolist()
                seen.update(("shape", s, k) for s, k in zip(tokens.shapes, fixed, strict=True))
                seen.update(("chain", "", int(fixed[a] == fixed[b])) for a, b in pairwise(tokens.places)
                            if a != b and min(fixed[a], fixed[b]) >= 0)
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["what", "shape", "label", "n"])

    rows = df.select(F.coalesce(F.col(text), F.lit("")).alias("t"))
    counts = rows.mapInPandas(tidy(count), "what string, shape string, label long, n long")
    # Shapes are digit counts; what lies beyond the longest number of interest is one shape.
    shape = F.when(F.length("shape") > 3, "long").otherwise(F.col("shape"))
    seen = {(r["what"], r["shape"], r["label"]): r["n"]
            for r in counts.groupBy("what", shape.alias("shape"), "label").agg(F.sum("n").alias("n")).collect()}
    labels = [*range(len(KINDS)), -1]
    shapes = sorted({s for what, s, _ in seen if what == "shape"})
    counted = np.array([[seen.get(("shape", s, k), 0) for k in labels] for s in shapes], float).reshape(-1, len(labels))
    # A label without any token looks like all tokens together.
    overall = counted.sum(axis=1, keepdims=True) / max(counted.sum(), 1)
    share = np.where(counted.sum(axis=0) > 0, counted / np.maximum(counted.sum(axis=0), 1), overall)
    other = COUNTED * share[:, -1:] + (1 - COUNTED) * overall
    table = np.log(np.hstack([COUNTED * share[:, :-1] + (1 - COUNTED) * other, other]))
    # Two tokens of unlike kinds agree by chance once in as many cases as there are kinds.
    agree, differ = seen.get(("chain", "", 1), 0), seen.get(("chain", "", 0), 0)
    rate = COUNTED * agree / max(agree + differ, 1) + (1 - COUNTED) / len(KINDS)
    return Field(dict(zip(shapes, table, strict=True)), float(np.log(max(rate * (len(KINDS) - 1) / (1 - rate), 1))))


def spans_text(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` by kind, then start, joined by commas; code points, end exclusive."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def personal_data(df: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base, spans) of every row: pattern counts and spans, and all spans.

    Null and empty texts have none.  Repeated rows get equal results.
    """
    rows = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    counts = [f"n_{kind}" for kind in KINDS]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "__text", 8 << 20):
            found = [find_personal_data(t, field) for t in frame.pop("__text")]
            for kind in KINDS:
                frame[f"n_{kind}"] = [len(base[kind]) for base, _ in found]
            frame["base"] = [spans_text(base) for base, _ in found]
            frame["spans"] = [spans_text(every) for _, every in found]
            yield frame

    carried = with_text_ids(rows)
    schema = f"`{key}` {carried.schema[key].dataType.simpleString()}, {' long, '.join(counts)} long, base string, spans string"
    return carried.mapInPandas(tidy(search), schema).withColumn(key, F.col(f"`{key}`").cast(rows.schema[key].dataType))


def masked(text: str, spans: dict[str, list[Span]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one, named by the first."""
    out, free = [], 0
    for a, b, kind in sorted((a, -b, kind) for kind in KINDS for a, b in spans[kind]):
        if a >= free:
            out += [text[free:a], f"<{kind}>"]
        free = max(free, -b)
    return "".join([*out, text[free:]])


def mask_personal_data(df: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``df`` with personal data masked in ``text``; null texts stay null and all other columns as they are."""

    def mask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, text, 8 << 20):
            frame[text] = [t if t is None else masked(t, find_personal_data(t, field)[1]) for t in frame[text]]
            yield frame

    carried = with_text_ids(df)
    return carried.mapInPandas(tidy(mask), carried.schema).select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in df.schema])
