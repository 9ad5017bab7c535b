"""Quality rules that vote, weighed by weak supervision.

Each rule looks at one property of a text and votes *good*, *bad* or
abstains.  Expectation-maximisation over the counts of all vote patterns
estimates how often good and bad texts draw each vote, without any labels,
and gives every pattern its probability of being a good text.  A text is kept
when that probability is at least one half, instead of when all rules pass.

The votes of a text depend on nothing but the text, so they are computed
where it lies: no text is shuffled, and only the table of vote patterns (at
most 3 to the number of rules) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.batches import by_size, tidy, with_text_ids
from sentinela.llm.words import SPACES, Words, mix

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
#: UTF-8 bytes that continue a character, so don't count as one.
CONTINUED = bytes(range(0x80, 0xC0))
#: Bytes of text judged at once.
FRAME = 512 << 10
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Columns that judging adds.
ADDED = {**dict.fromkeys(COUNTS, "long"), "base_failed": "boolean", "quality": "double", "kept": "boolean"}
#: Property, the value from which a text looks bad, the value up to which it looks good; between them the rule abstains.
RULES = {
    "symbols per word": (0.25, 0.05),
    "characters other than letters and digits": (0.25, 0.15),
    "capitals among ASCII letters": (0.5, 0.2),
    "words without a letter or digit": (0.25, 0.05),
    "exclamation and question marks per word": (0.3, 0.08),
    "distance of the mean word length from 6": (5.0, 3.0),
    "repeated share of non-empty lines": (0.3, 0.02),
    "words in repeated windows": (0.15, 0.05),
    "share of the commonest word": (0.3, 0.15),
}
#: Letters and digits; every byte of a character beyond ASCII counts as one.
_PLAIN = np.array([chr(c).isalnum() or c >= 0x80 for c in range(256)])


def repeated_words(words: Words, width: int = WINDOW) -> np.ndarray:
    """Per text, the words covered by a window of ``width`` words that occurs twice or more in it."""
    windows, at = words.windows(width)
    windows = mix(windows + words.owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    if len(again):
        place = np.minimum(np.searchsorted(again, windows), len(again) - 1)
        starts = at[again[place] == windows]
        edges[starts] += 1
        edges[starts + width] -= 1
    return words.per_text(np.cumsum(edges[:-1]) > 0)


def commonest_word(words: Words) -> np.ndarray:
    """Per text, how often its most frequent word occurs."""
    most = np.zeros(words.texts, np.int64)
    keys = np.sort(words.owner.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    np.maximum.at(most, (keys[runs] >> np.uint64(40)).astype(np.int64), np.diff([*runs, len(keys)]))
    return most


def measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(texts, COUNTS) the base counts, and (texts, RULES) the value for each rule."""
    words = Words(texts)

    def held(counted: bytes) -> np.ndarray:
        return np.array([len(t) - len(t.translate(None, counted)) for t in texts], np.int64)

    repeated_lines, lines = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(texts):
        filled = [line for line in text.split(b"\n") if line.strip()]
        lines[i], repeated_lines[i] = len(filled), len(filled) - len(set(filled))
    chars = np.array([len(t) for t in texts], np.int64) - held(SPACES + CONTINUED)
    capitals, small, symbols = held(UPPER), held(LOWER), held(SYMBOLS)
    beyond, digits = held(bytes(range(0xC0, 256))), held(b"0123456789")
    repeated = repeated_words(words)
    plain = np.concatenate([[0], np.cumsum(_PLAIN[np.frombuffer(words.joined, np.uint8)])])
    bare = words.per_text(plain[words.ends] == plain[words.starts])
    n = np.maximum(1, words.sizes)
    values = [symbols / n, 1 - (capitals + small + digits + beyond) / np.maximum(1, chars),
              capitals / np.maximum(1, capitals + small), bare / n, held(b"!?") / n, abs(chars / n - 6),
              repeated_lines / np.maximum(1, lines), repeated / n,
              np.where(n < 2 * MIN_WORDS, 0.2, commonest_word(words) / n)]
    return np.stack([words.sizes, chars, symbols, repeated_lines, repeated], axis=1), np.stack(values, axis=1)


def votes_of(values: np.ndarray) -> np.ndarray:
    """Pattern numbers: one base-3 digit per rule, 0 abstains, 1 good, 2 bad."""
    bad, good = np.array(list(RULES.values())).T
    votes = np.where(values >= bad, 2, np.where(values <= good, 1, 0))
    return votes @ (3 ** np.arange(len(RULES)))


def pattern_digits(patterns: np.ndarray) -> np.ndarray:
    """(patterns, rules): the vote of each rule."""
    return patterns[:, None] // 3 ** np.arange(len(RULES)) % 3


def quality_of_patterns(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability that a text with each vote pattern is good, by expectation-maximisation.

    Starts from the majority of votes.  Rules are taken to err independently
    of one another given the quality; each has its own chance of each vote for
    good and for bad texts.  A pattern without a single vote gets the prior.
    """
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns], float)
    digits = pattern_digits(patterns)
    seen = np.stack([digits == v for v in range(3)], axis=2).astype(float)
    lead = (digits == 1).sum(1) - 3.0 * (digits == 2).sum(1)
    good = 1 / (1 + np.exp(-lead))
    for _ in range(rounds):
        sides = np.stack([good, 1 - good]) * weight
        prior = (sides.sum(1) + 1) / (weight.sum() + 2)
        chance = np.einsum("sp,prv->srv", sides, seen) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
        # A bad vote never speaks for a text: where the estimate says so, the rule tells nothing.
        flipped = chance[0, :, 2] > chance[1, :, 2]
        chance[:, flipped] = chance[:, flipped].mean(axis=0)
        log = np.log(prior)[:, None] + np.einsum("prv,srv->sp", seen, np.log(chance))
        after = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        moved, good = np.abs(after - good).max(), after
        if moved < 1e-9:
            break
    return dict(zip(patterns.tolist(), good.tolist(), strict=True))


def _measured(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Base counts and vote pattern of each text; a null text counts as empty."""
    counts, values = measure([t or b"" for t in texts])
    return counts, votes_of(values)


def fit_rules(df: DataFrame, text: str = "text") -> dict[int, float]:
    """Each vote pattern's probability of a good text, estimated from all rows of ``df``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(3 ** len(RULES), np.int64)
        for frame in by_size(frames, "t", FRAME):
            np.add.at(total, _measured(frame["t"])[1], 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"pattern": found, "n": total[found]})

    votes = df.select(F.col(text).cast("binary").alias("t")).mapInPandas(tidy(count), "pattern long, n long")
    counts = votes.groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    return quality_of_patterns({r["pattern"]: r["n"] for r in counts})


def judge_quality(df: DataFrame, quality: dict[int, float], text: str = "text") -> DataFrame:
    """Every row of ``df`` with its counts, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    New columns replace columns of the same name.  A null or empty text counts
    as no words and fails the base rule (fewer than 10 words, or over 20% of
    words in repeated windows).  Repeated rows are judged alike.
    """
    others = [c for c in df.columns if c.lower() not in ADDED]
    rows = df.select(*[F.col(f"`{c}`") for c in others], F.col(text).cast("binary").alias("__text"))
    rows = with_text_ids(rows)
    schema = T.StructType(rows.schema.fields[:-1])
    for name, kind in ADDED.items():
        schema = schema.add(name, kind)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "__text", FRAME):
            counts, patterns = _measured(frame.pop("__text"))
            for name, column in zip(COUNTS, counts.T, strict=True):
                frame[name] = column
            frame["base_failed"] = (counts[:, 0] < MIN_WORDS) | (
                100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            frame["quality"] = [quality[p] for p in patterns.tolist()]
            frame["kept"] = ~frame["base_failed"] & (frame["quality"] >= 0.5)
            yield frame

    judged = rows.mapInPandas(tidy(judge), schema)
    return judged.select([F.col(f"`{c}`").cast(df.schema[c].dataType).alias(c) for c in others] + list(ADDED))
