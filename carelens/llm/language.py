"""Language identification with a bidirectional recurrent network over bytes.

A gated recurrent unit reads each word forwards, another one backwards, and together
they label every byte of a word with language probabilities. The mean over all letters of a
document gives its language. Words are read on their own, so each distinct word is
read once by a worker, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import held_out, read_table
from carelens.llm.learning import sample_texts
from carelens.llm.words import Words, blocks, kept_by_worker, words_of

HIDDEN = 16
LONGEST = 24  # longer words are read in pieces of so many bytes
MOST_TEXTS = 1500
UNKNOWN = "und"
CACHED_WORDS = 1_000_000

_BYTES = np.arange(256)
LETTERS = (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Weights of both directions and of the output layer; ``classes`` are the learned languages."""

    def __init__(self, classes: list[str], hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.classes, self.hidden = classes, hidden
        self.weights = {f"{name}{k}": value for k in "fb" for name, value in (("x", normal(256, 3 * hidden)), ("h", normal(hidden, 3 * hidden)), ("c", np.zeros(3 * hidden, np.float32)))}
        self.weights |= {"out": normal(2 * hidden, len(classes)), "bias": np.zeros(len(classes), np.float32)}

    def states(self, codes: np.ndarray, mask: np.ndarray, side: str) -> list[tuple]:
        """Run one direction over padded words (word, position); keeps what training needs of each step."""
        x, h, c = (self.weights[n + side] for n in "xhc")
        n, state, kept = self.hidden, np.zeros((len(codes), self.hidden), np.float32), []
        for t in range(codes.shape[1]) if side == "f" else range(codes.shape[1] - 1, -1, -1):
            given, own = x[codes[:, t]] + c, state @ h
            gates = squash(given[:, : 2 * n] + own[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
            on = mask[:, t : t + 1]
            after = state + on * (1 - update) * (new - state)
            kept.append((t, state, update, reset, new, own[:, 2 * n :], on, after))
            state = after
        return kept

    def label(self, codes: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Language probabilities of every position: (word, position, language)."""
        sides = [self.states(codes, mask, k) for k in "fb"]
        joined = np.zeros((*codes.shape, 2 * self.hidden), np.float32)
        for k, side in enumerate(sides):
            for step in side:
                joined[:, step[0], k * self.hidden : (k + 1) * self.hidden] = step[-1]
        logits = joined @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True), joined, *sides

    def gradient(self, codes: np.ndarray, mask: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Back-propagation through time of the mean cross entropy over all positions."""
        odds, joined, *sides = self.label(codes, mask)
        odds[np.arange(len(codes)), :, language] -= 1
        error = odds * (mask / mask.sum())[:, :, None]
        slopes = {"out": np.einsum("wth,wtc->hc", joined, error), "bias": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        n = self.hidden
        for k, side in zip("fb", sides, strict=True):
            own = back[:, :, :n] if k == "f" else back[:, :, n:]
            h = self.weights["h" + k]
            slope_x, slope_h, slope_c = (np.zeros_like(self.weights[name + k]) for name in "xhc")
            later = np.zeros((len(codes), n), np.float32)
            for t, state, update, reset, new, part, on, _ in reversed(side):
                total = later + own[:, t]
                inner = total * on
                to_new = inner * (1 - update) * (1 - new**2)
                to_update = -inner * (new - state) * update * (1 - update)
                to_reset = to_new * part * reset * (1 - reset)
                given = np.concatenate([to_update, to_reset, to_new], 1)
                through = np.concatenate([to_update, to_reset, to_new * reset], 1)
                np.add.at(slope_x, codes[:, t], given)
                slope_c += given.sum(0)
                slope_h += state.T @ through
                later = total - inner * (1 - update) + through @ h.T
            slopes |= {"x" + k: slope_x, "h" + k: slope_h, "c" + k: slope_c}
        return slopes


def padded(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the chosen words in pieces of equal width: codes, mask of letters, and the word of each piece."""
    length = words.end[chosen] - words.start[chosen]
    pieces = -(-length // LONGEST)
    of = np.repeat(np.arange(len(chosen)), pieces)
    skip = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST
    left = np.minimum(length[of] - skip, LONGEST)
    place = np.arange(int(left.max()) if len(left) else 1)
    at = (words.start[chosen][of] + skip)[:, None] + np.minimum(place, left[:, None] - 1)
    codes = words.data[at]
    return codes, (place < left[:, None]).astype(np.float32), of


def train(texts: list[str], languages: list[str], steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 5) -> Network | None:
    """Fit a network to words drawn at random from labelled texts."""
    classes = sorted(set(languages))
    if not classes:
        return None
    network, rng = Network(classes), np.random.default_rng(seed)
    words = words_of(pa.array(texts, pa.string()), LETTERS)
    label = np.searchsorted(classes, languages)[words.text]
    groups = [x for x in (np.flatnonzero(label == k) for k in range(len(classes))) if len(x)]
    if not groups:
        return network
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(x, batch // len(groups) + 1) for x in groups])
        codes, mask, of = padded(words, chosen)
        for name, slope in network.gradient(codes, mask, label[chosen][of]).items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            network.weights[name] -= rate * (1 - step / (steps + 1)) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def word_votes(network: Network, words: Words, chosen: np.ndarray) -> np.ndarray:
    """For each chosen word the sum of its letters' language probabilities, with their number at the end."""
    votes = np.zeros((len(chosen), len(network.classes) + 1), np.float32)
    order = np.argsort(words.end[chosen] - words.start[chosen])
    for part in np.array_split(order, -(-len(order) // 1024)) if len(order) else []:
        codes, mask, of = padded(words, chosen[part])
        odds = network.label(codes, mask)[0]
        found = np.concatenate([np.einsum("wtc,wt->wc", odds, mask), mask.sum(1, keepdims=True)], 1)
        np.add.at(votes, part[of], found)
    return votes


def identify(network: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(network.classes) + 1 if network else 2
        version = network and network.weights["out"].tobytes()
        seen = kept_by_worker("word languages", version, lambda: [np.zeros(0, np.uint64), np.zeros((0, width), np.float32)])
        for batch in blocks(batches):
            words = words_of(batch.column("text"), LETTERS)
            pooled = np.zeros((batch.num_rows, width))
            if network and len(words.hash):
                distinct, first, of = np.unique(words.hash, return_index=True, return_inverse=True)
                known, votes = seen
                if len(known) > CACHED_WORDS:
                    known, votes = known[:0], votes[:0]
                new = ~np.isin(distinct, known, assume_unique=True)
                place = np.searchsorted(known, distinct[new])
                known, votes = np.insert(known, place, distinct[new]), np.insert(votes, place, word_votes(network, words, first[new]), 0)
                seen[:] = known, votes
                each = votes[np.searchsorted(known, distinct)]
                pooled = np.stack([np.bincount(words.text, each[of, k], batch.num_rows) for k in range(width)], 1)
            letters = np.maximum(pooled[:, -1:], 1)
            odds = pooled[:, :-1] / letters
            best = odds.argmax(1)
            names = [network.classes[k] if n and has_letter(batch.column("text")[i]) else UNKNOWN for i, (k, n) in enumerate(zip(best, pooled[:, -1], strict=True))] if network else [UNKNOWN] * batch.num_rows
            score = np.where(np.array(names, object) == UNKNOWN, 0.0, np.clip(odds.max(1), 0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def has_letter(text: pa.Scalar) -> bool:
    return any(x.isalpha() for x in text.as_py() or "")


def identify_languages(docs: DataFrame, held: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (mean probability of that language, 0 to 1).

    Learns from at most MOST_TEXTS documents with a ``lang`` that aren't held out. A text that
    is null or has no letter gets ``und`` and score 0, as do all without anything to learn from.
    """
    sample = sample_texts(docs, docs.select("doc_id", "lang"), "lang", held, MOST_TEXTS).toArrow()
    network = train(sample.column("text").to_pylist(), sample.column("label").to_pylist())
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(identify(network), "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document in ``documents``."""
    return identify_languages(read_table(spark, sf_dir, "documents"), held_out(4, 2))
