"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text as UTF-8 bytes in windows of ``WINDOW`` bytes, once
from each end, gives every byte position a probability for each language, and
averages them over the whole text.  It is trained by backpropagation through
time on short windows of labelled texts, in numpy.  Both gates use a clipped
linear sigmoid, which costs a fraction of the exact one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.batches import by_size

WINDOW = 64
HIDDEN = 8
#: Windows that pass through the network together; their states stay in the processor's cache.
LANES = 1024
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights; the first axis of ``inputs`` and ``recurrent`` is the reading direction, forwards then backwards."""

    languages: list[str]
    inputs: np.ndarray  # (2, 3H, 256): what each byte adds to the update gate, the reset gate and the candidate
    recurrent: np.ndarray  # (2, 3H, H)
    output: np.ndarray  # (languages, 2H)
    bias: np.ndarray  # (languages, 1)


def _feed(net: ByteNetwork, windows: np.ndarray, t: int) -> np.ndarray:
    """Input terms at step ``t``: byte t for the forward direction, byte T-1-t for the backward one."""
    fed = np.empty((*net.inputs.shape[:2], windows.shape[1]), np.float32)
    for side, read in enumerate((windows[t], windows[-1 - t])):
        np.take(net.inputs[side], read, axis=1, out=fed[side], mode="clip")
    return fed


def _step(net: ByteNetwork, state: np.ndarray, fed: np.ndarray) -> tuple[np.ndarray, ...]:
    """One position for all lanes: new state, and what backpropagation needs.  Overwrites ``fed``."""
    past = np.matmul(net.recurrent, state)
    gates, candidate = fed[:, : 2 * HIDDEN], fed[:, 2 * HIDDEN:]
    gates += past[:, : 2 * HIDDEN]
    np.clip(gates, 0, 1, out=gates)
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    candidate += reset * past[:, 2 * HIDDEN:]
    np.tanh(candidate, out=candidate)
    after = state - candidate
    after *= update
    after += candidate
    return after, update, reset, candidate, past[:, 2 * HIDDEN:]


def _align(states: np.ndarray) -> np.ndarray:
    """Put the backward direction's rows at the positions they describe; its own inverse."""
    states[:, 1] = states[::-1, 1].copy()
    return states


def _probabilities(net: ByteNetwork, states: np.ndarray) -> np.ndarray:
    """(T, languages, lanes): each position's language probabilities."""
    scores = np.matmul(net.output, states.reshape(len(states), 2 * HIDDEN, -1)) + net.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def label_positions(net: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """Language probabilities of every position of ``windows`` (T, lanes), bytes."""
    state = np.zeros((2, HIDDEN, windows.shape[1]), np.float32)
    states = np.empty((len(windows), *state.shape), np.float32)
    for t in range(len(windows)):
        state = states[t] = _step(net, state, _feed(net, windows, t))[0]
    return _probabilities(net, _align(states))


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the cross-entropy at every position that holds a byte."""
    lanes = np.arange(len(labels))
    state = np.zeros((2, HIDDEN, len(labels)), np.float32)
    steps, states = [], np.empty((len(windows), *state.shape), np.float32)
    for t in range(len(windows)):
        before = state
        state, *rest = _step(net, before, _feed(net, windows, t))
        states[t] = state
        steps.append((before, *rest))
    seen = _align(states)
    error = _probabilities(net, seen)
    error[:, labels, lanes] -= 1
    error *= known[:, None, :] / max(1, known.sum())
    d_output = np.einsum("tlb,thb->lh", error, seen.reshape(len(seen), 2 * HIDDEN, -1), optimize=True)
    d_bias = error.sum(axis=(0, 2))[:, None]
    d_states = _align(np.matmul(net.output.T, error).reshape(seen.shape))
    d_inputs, d_recurrent = np.zeros_like(net.inputs), np.zeros_like(net.recurrent)
    carried = np.zeros_like(state)
    for t in range(len(windows) - 1, -1, -1):
        before, update, reset, candidate, past = steps[t]
        d_state = d_states[t] + carried
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (before - candidate) * ((update > 0) & (update < 1))
        d_reset = d_candidate * past * ((reset > 0) & (reset < 1))
        d_past = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_past @ before.transpose(0, 2, 1)
        carried = net.recurrent.transpose(0, 2, 1) @ d_past + d_state * update
        d_fed = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        for side, read in enumerate((windows[t], windows[-1 - t])):
            hot = np.zeros((len(read), 256), np.float32)
            hot[lanes, read] = 1
            d_inputs[side] += d_fed[side] @ hot
    return [d_inputs, d_recurrent, d_output, d_bias]


def train(samples: list[tuple[bytes, str]], steps: int = 150, lanes: int = 128, seed: int = 7) -> ByteNetwork:
    """Fit the network to (text, language) samples with Adam; the same samples give the same weights."""
    languages = sorted({lang for _, lang in samples})
    draw = np.random.default_rng(seed)
    shapes = (2, 3 * HIDDEN, 256), (2, 3 * HIDDEN, HIDDEN), (len(languages), 2 * HIDDEN)
    weights = [draw.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    for w in weights[:2]:
        w[:, : 2 * HIDDEN] /= 4
    weights[0][:, : 2 * HIDDEN] += 0.5  # gates start half open
    weights.append(np.zeros((len(languages), 1), np.float32))
    net = ByteNetwork(languages, *weights)
    if not samples:
        return net
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    texts = [[text for text, lang in samples if lang == name] for name in languages]
    for n in range(1, steps + 1):
        labels = draw.integers(0, len(languages), lanes)
        windows, known = np.zeros((WINDOW, lanes), np.intp), np.zeros((WINDOW, lanes), np.float32)
        for lane, label in enumerate(labels):
            text = texts[label][draw.integers(len(texts[label]))]
            start = draw.integers(0, max(1, len(text) - WINDOW + 1))
            piece = np.frombuffer(text[start: start + WINDOW], np.uint8)
            windows[: len(piece), lane] = piece
            known[: len(piece), lane] = 1
        rate = 0.02 * min(1, 2 * (1 - n / (steps + 1)))
        for w, g, m, v in zip(weights, _gradients(net, windows, labels, known), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
    return net


def pooled(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """(texts, languages): probabilities averaged over every byte of each text; zeros for empty texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    padded = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    rows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    filled = np.full(len(rows), WINDOW)
    filled[np.cumsum(counts)[sizes > 0] - 1] = ((sizes - 1) % WINDOW + 1)[sizes > 0]
    total = np.zeros((len(texts), len(net.languages)))
    for start in range(0, len(rows), LANES):
        part = slice(start, start + LANES)
        found = label_positions(net, rows[part].T.astype(np.intp))
        short = np.flatnonzero(filled[part] < WINDOW)
        for lane in short:
            found[filled[part][lane]:, :, lane] = 0
        np.add.at(total, owner[part], found.sum(axis=0).T)
    return total / np.maximum(sizes, 1)[:, None]


def training_sample(
    df: DataFrame, text: str, lang: str, key: str, per_language: int, piece: int = 2000
) -> list[tuple[bytes, str]]:
    """About ``per_language`` labelled texts of each language, chosen by a hash of ``key``; ``piece`` characters of each.

    The piece starts anywhere in the text, at a place that the hash decides, so
    that later parts of long texts are learned too.  Only rows that have both a text and a language are used.
    """
    rows = df.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where(
        F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r["l"]: r["count"] for r in rows.groupBy("l").count().collect()}
    if not counts:
        return []
    share = F.coalesce(*[F.when(F.col("l") == name, F.lit(2.0 * per_language / n)) for name, n in counts.items()])
    chance = F.pmod(F.xxhash64(F.col("k").cast("string"), F.lit("language sample")), F.lit(1_000_003)) / 1_000_003
    starts = F.greatest(F.length("t") - piece + 1, F.lit(1))
    start = F.pmod(F.xxhash64(F.col("k").cast("string"), F.lit("language piece")), starts) + 1
    picked = (rows.where(chance < share)
              .select("k", "l", F.substr("t", start.cast("int"), F.lit(piece)).cast("binary").alias("t"), chance.alias("c"))
              .orderBy("c", "k", "t").limit(2 * per_language * len(counts)))
    taken: dict[str, int] = {}
    samples = []
    for r in picked.collect():
        taken[r["l"]] = taken.get(r["l"], 0) + 1
        if taken[r["l"]] <= per_language and r["t"]:
            samples.append((bytes(r["t"]), r["l"]))
    return samples


def identify_languages(df: DataFrame, net: ByteNetwork, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score`` (0 to 1), the winner's mean probability.

    Every byte of every text is labelled.  A null text, a text without a
    letter, and any text when nothing was learned give ``und`` with score 0.
    Repeated rows get equal results; ties go to the first language by name.
    """
    rows = df.select(*[F.col(c) for c in keep], F.col(text).cast("binary").alias("__text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "__text", 8 << 20):
            texts = [t or b"" for t in frame.pop("__text")]
            named = np.array([any(c.isalpha() for c in t.decode("utf-8", "replace")) for t in texts], bool)
            found = pooled(net, texts) if net.languages else np.zeros((len(texts), 1))
            best = found.argmax(axis=1)
            named &= bool(net.languages)
            names = np.array([*net.languages, UNDETERMINED], object)
            frame["lang_pred"] = names[np.where(named, best, len(names) - 1)]
            frame["score"] = np.where(named, np.clip(found[np.arange(len(best)), best], 0, 1), 0.0)
            yield frame

    return rows.mapInPandas(predict, ", ".join([*fields, "lang_pred string", "score double"]))
