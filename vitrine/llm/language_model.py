"""A hidden Markov model of texts, with word counts over the whole corpus.

Hidden states emit symbols: one for each of the most frequent words, and one that
stands for any other word, which is then drawn by its share among those others.
Every token of every training text is counted, so rare words keep their own
probabilities; only the hidden part is limited to ``SYMBOLS`` words.

Training starts from seeded random parameters and repeats Baum-Welch rounds over all
training texts until their likelihood settles.  In each round tasks add up expected counts, Spark sums them by symbol, and the
driver receives one row for each symbol.  Scoring runs the scaled forward recursion
over whole texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import SPACED, hashes, pieces, split
from vitrine.llm.work import saved

STATES = 8
SYMBOLS = 1 << 14
# Words whose counts every task holds; those of all others are joined.
KNOWN_WORDS = 1 << 18
# Training ends when a round raises the mean log probability of a token by less than this.
SETTLED = 1e-3
# Baum-Welch reads longer texts in stretches of this many tokens from their beginning; scoring reads them whole.
STRETCH = 512
CHUNK_TOKENS = 1 << 19
# What smoothing adds to each count.
ADD = 0.1
# The end of a text, as the hash of a word that no text can hold.
END = np.uint64(0x0123456789ABCDEF)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, A-Z lower-cased, and its end; and where each text begins."""
    words = split(texts, SPACED, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(int(first[-1]), END, np.uint64)
    own = np.ones(len(out), bool)
    own[first[1:] - 1] = False
    out[own] = hashes(words)
    return out, first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_h, total_n = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total_h.view(np.int64)), pa.array(total_n)], ["h", "n"])

    for piece in pieces(batches, "text"):
        h, n = np.unique(_tokens(piece.column("text"))[0], return_counts=True)
        h, where = np.unique(np.concatenate([total_h, h]), return_inverse=True)
        total_h, total_n = h, np.bincount(where, np.concatenate([total_n, n]), len(h)).astype(np.int64)
        if len(total_h) > 1 << 20:
            yield rows()
            total_h, total_n = total_h[:0], total_n[:0]
    yield rows()


@dataclass
class Vocabulary:
    """Counts over the training texts; the most frequent words come with their hashes."""

    tokens: int
    distinct: int
    h: np.ndarray  # ascending
    n: np.ndarray
    symbol: np.ndarray  # from 0 up for words with a symbol of their own; all others have ``own``
    own: int

    @property
    def total(self) -> float:
        return self.tokens + ADD * (self.distinct + 1)

    @property
    def other_mass(self) -> float:
        return self.total - float((self.n[self.symbol < self.own] + ADD).sum())


def vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.sum("n"), F.count("n")).first()
    # The lowest count at which no more than KNOWN_WORDS words are as frequent; sorting by count would send that many from every task.
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).select("n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("words"))
    least = by_count.filter(F.col("words") <= KNOWN_WORDS).agg(F.min("n")).first()[0]
    top = counts.filter(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "h"], ascending=[False, True])
    h = top["h"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(h)
    own = min(len(h), SYMBOLS)
    symbol = np.minimum(np.arange(len(h)), own)
    return Vocabulary(tokens or 0, distinct, h[order], top["n"].to_numpy(np.int64)[order], symbol[order], own)


def _read(words: Vocabulary):
    """Each text's symbols, what its known words add to the scores, and the hashes of all others."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, own = np.log10(words.n + ADD), words.own
        for piece in pieces(batches, "text"):
            h, first = _tokens(piece.column("text"))
            at = np.minimum(np.searchsorted(words.h, h), max(0, len(words.h) - 1))
            known = words.h[at] == h if len(words.h) else np.zeros(len(h), bool)
            log = np.where(known, logs[at], 0.0) if len(words.h) else np.zeros(len(h))
            symbol = np.where(known, words.symbol[at], own).astype("<u2") if len(words.h) else np.zeros(len(h), "<u2")

            def added(x: np.ndarray, first: np.ndarray = first) -> pa.Array:
                return pa.array(np.add.reduceat(x, first[:-1]))

            new = np.concatenate([[0], np.cumsum(~known)])[first]
            others = pa.ListArray.from_arrays(pa.array(new, pa.int32()), pa.array(h[~known].view(np.int64)))
            text = [symbol[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            columns = [piece.column("key"), piece.column("training"), pa.array(np.diff(first)), added(known.astype(np.int64)), added(log), added(np.where(symbol == own, log, 0.0)), pa.array(text, pa.binary()), others]
            yield pa.RecordBatch.from_arrays(columns, ["key", "training", "n_tokens", "n_known", "log_all", "log_other", "symbols", "others"])

    return run


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # symbol, state

    @classmethod
    def of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, share: np.ndarray) -> Model:
        """Probabilities from expected counts; ``share`` of each symbol keeps every emission possible."""
        emit = emit + 20.0 * share[:, None]
        start, move = start + 0.1, move + 0.1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _by_time(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")


def log_likelihood(model: Model, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence of symbols, by the scaled forward recursion for all at once."""
    order, active = _by_time(np.diff(first))
    begin, out = first[:-1][order], np.zeros(len(order))
    a = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(active.tolist()):
        a = a[:n] @ model.move if t else a[:n]
        a *= model.emit[symbols[begin[:n] + t]]
        scale = a.sum(axis=1)
        a /= scale[:, None]
        out[:n] += np.log(scale)
    result = np.empty(len(order))
    result[order] = out
    return result


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: how often sequences start in each state, move between states and emit each symbol from each."""
    return _expected(model, symbols, first, np.ones(len(first) - 1, bool))[:3]


def _expected(model: Model, symbols: np.ndarray, first: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """The expected counts, and the natural log probability of all sequences.

    Sequences that aren't ``whole`` go on with a text: they begin in any state, by its
    share in the long run, and count as no start.
    """
    lengths = np.diff(first)
    order, active = _by_time(lengths)
    whole = whole[order]
    begins = np.where(whole[:, None], model.start, np.linalg.matrix_power(model.move, 1 << 16)[0])
    begin = first[:-1][order]
    place = np.concatenate([[0], np.cumsum(active)])
    seen = np.concatenate([symbols[begin[:n] + t] for t, n in enumerate(active.tolist())]) if len(active) else symbols[:0]
    emit = model.emit[seen]
    forward, scale = np.empty_like(emit), np.empty(len(emit))
    for t, n in enumerate(active.tolist()):
        low, high = place[t], place[t + 1]
        a = emit[low:high] * (forward[place[t - 1] : place[t - 1] + n] @ model.move if t else begins[:n])
        scale[low:high] = a.sum(axis=1)
        forward[low:high] = a / scale[low:high, None]
    move, back = np.zeros_like(model.move), np.ones((len(order), len(model.start)))
    for t in range(len(active) - 1, 0, -1):
        n, low, high = active[t], place[t], place[t + 1]
        b = back[:n] * emit[low:high] / scale[low:high, None]
        move += forward[place[t - 1] : place[t - 1] + n].T @ b
        forward[low:high] *= back[:n]  # now the share of each state at this step
        back[:n] = b @ model.move.T
    if len(active):
        forward[: active[0]] *= back[: active[0]]
    counts = np.stack([np.bincount(seen, forward[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return forward[: active[0]][whole[: active[0]]].sum(axis=0) if len(active) else np.zeros(len(model.start)), move * model.move, counts, float(np.log(scale).sum())


def _sequences(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_TOKENS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for piece in pieces(batches, "symbols", 2 * limit):
        symbols = np.concatenate([np.frombuffer(x.as_buffer(), "<u2") for x in piece.column("symbols")]).astype(np.int64)
        yield piece, symbols, np.concatenate([[0], np.cumsum([len(x.as_buffer()) // 2 for x in piece.column("symbols")])])


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of texts begin, with the end of the last, and which of them begin a text."""
    parts = -(-np.diff(first) // STRETCH)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(first[:-1], parts) + place * STRETCH, first[-1]), place == 0


def _expect(model: Model):
    """One row for each symbol seen; those below 0 hold the starts (-1), the moves and, last, the log probability."""
    states = len(model.start)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape)]
        log = 0.0
        for _, symbols, first in _sequences(batches):
            cuts, whole = _stretches(first)
            low = 0
            while low < len(whole):
                high = max(low + 1, int(np.searchsorted(cuts, cuts[low] + CHUNK_TOKENS, side="right")) - 1)
                *counts, more = _expected(model, symbols, cuts[low : high + 1], whole[low:high])
                low = high
                log += more
                for part, found in zip(total, counts, strict=True):
                    part += found
        seen = np.flatnonzero(total[2].any(axis=1))
        rows = np.vstack([total[0], total[1], np.full(states, log), total[2][seen]])
        columns = [pa.array(np.concatenate([-1 - np.arange(states + 2), seen])), *(pa.array(np.ascontiguousarray(rows[:, k])) for k in range(states))]
        yield pa.RecordBatch.from_arrays(columns, ["symbol", *(f"s{k}" for k in range(states))])

    return run


def train(texts: DataFrame, words: Vocabulary, states: int = STATES, rounds: int | None = None) -> Model:
    """Fit a model to ``texts(symbols)``, in ``rounds`` rounds or until the likelihood settles."""
    size = words.own + 1
    share = np.zeros(size)
    np.add.at(share, words.symbol, words.n)
    share[-1] = words.other_mass
    share /= share.sum()
    rng = np.random.default_rng(0)
    noise = rng.uniform(0.5, 1.5, (size, states)) * share[:, None]
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), noise / noise.sum(axis=0))
    schema = ", ".join(["symbol long", *(f"s{k} double" for k in range(states))])
    before, gains = -np.inf, [np.inf]
    for _ in itertools.count() if rounds is None else range(rounds):
        sums = texts.select("symbols").mapInArrow(_expect(model), schema).groupBy("symbol").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)])
        rows = sums.toPandas().set_index("symbol").sort_index()
        special = rows.reindex(-1 - np.arange(states + 2), fill_value=0.0).to_numpy()
        emit = np.zeros((size, states))
        emit[rows.index[rows.index >= 0]] = rows[rows.index >= 0].to_numpy()
        tokens = emit.sum()
        if not tokens:
            break
        model = Model.of(special[0], special[1:-1], emit, share)
        now = special[-1, 0] / tokens
        gains.append(now - before)
        before = now
        # Random states part slowly at first: gains then grow from round to round.
        if gains[-1] < SETTLED and gains[-1] <= gains[-2] < np.inf:
            break
    return model


def _score(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, symbols, first in _sequences(batches, 8 * CHUNK_TOKENS):
            log = log_likelihood(model, symbols, first) / np.log(10)
            other = np.add.reduceat((symbols == len(model.emit) - 1).astype(np.int64), first[:-1])
            names = [c for c in piece.schema.names if c != "symbols"]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in names), pa.array(log), pa.array(other)], [*names, "hidden", "n_other"])

    return run


def scores(docs: DataFrame, may_learn: Callable[[Column], Column], key: str = "doc_id", text: str = "text", states: int = STATES, rounds: int | None = None) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows whose key ``may_learn`` admits.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are
    white-space separated words, A-Z lower-cased, and one end for each text, so a null
    or empty text has one.  ``base_score`` takes tokens as independent, ``score`` is the
    hidden Markov model's.  A word that no training text holds counts as ADD.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("training", F.coalesce(may_learn(F.col("key")), F.lit(True)))
    counts = rows.filter("training").select("text").mapInArrow(_count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    counts = saved(counts, "word-counts")
    words = vocabulary(counts)
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, training boolean, n_tokens long, n_known long, log_all double, log_other double, symbols binary, others array<long>"
    texts = saved(rows.mapInArrow(_read(words), schema).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = train(texts.filter("training"), words, states, rounds)
    # Words beyond the known ones: their counts come by a join, then are summed by text.
    rare = texts.select("row", F.explode("others").alias("h")).join(counts, "h", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADD)).alias("rare_log"))
    columns = ["key", "row", "n_tokens", "n_known", "log_all", "log_other", "symbols"]
    found = texts.select(columns).mapInArrow(_score(model), f"key {kind}, row long, n_tokens long, n_known long, log_all double, log_other double, hidden double, n_other long")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return found.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("log_all") + rare_log - F.col("n_tokens") * float(np.log10(words.total))).alias("base_score"),
        (F.col("hidden") + F.col("log_other") + rare_log - F.col("n_other") * float(np.log10(words.other_mass))).alias("score"),
    )
