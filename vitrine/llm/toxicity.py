"""Toxic texts by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report, other.  Three
transducers, composed into one machine, read the symbols of a clause: negation
marks an insult or threat that shortly follows a negation, reported speech one that
follows a verb of speaking, and aim one whose clause also names a target.  What
the machine emits are matches, each of a kind such as "insult, negated, aimed".
A text's score is a logistic function of its matches' weights.

The word lists below are a start.  Insults are also learned from labelled texts, as
are the weights of the kinds of match, which otherwise keep the given ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import LETTERS_DIGITS, Words, hashes, pieces, split

INSULTS = "idiot idiots moron morons loser losers scum imbecile bastard bastards asshole bitch idiota imbécil estúpido estúpida cabrón connard connasse salaud abruti arschloch idioten dummkopf trottel missgeburt"
THREATS = "kill murder strangle stab behead matar mataré matarte tuer tuerai étrangler umbringen töten ermorden"
TARGETS = "you your yours youre u him her them they he she tú usted ustedes vosotros toi tu vous ton votre du dich dir dein deine ihr euch sie"
NEGATIONS = "not no never none isnt arent dont wont nunca jamás ne pas jamais non nicht kein keine nie niemals"
REPORTS = "said says say told wrote quoted called claimed dijo dice escribió dit écrit déclaré sagte sagt schrieb behauptete"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
# How many words a negation or a verb of speaking reaches.
REACH = 4

# Matches are numbered by bits: threat 1, negated 2, reported 4, aimed 8.
KINDS = 16

# Deciding which texts to learn from: at most so many labelled rows of each class.
SAMPLE_ROWS = 2000
# Learned stems have so many letters, and explain so many texts that no other stem does.
STEM = (4, 8)
MIN_SUPPORT = 3
MIN_LOG_ODDS = 3.0


@dataclass(frozen=True)
class Transducer:
    """``step(state, symbol)`` gives the next state and what is emitted, a tuple of symbols; reading starts in state 0."""

    states: int
    step: Callable


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that feeds what ``first`` emits to ``second``."""

    def step(state: int, symbol):
        a, b = divmod(state, second.states)
        a, between = first.step(a, symbol)
        out = []
        for s in between:
            b, emitted = second.step(b, s)
            out += emitted
        return a * second.states + b, tuple(out)

    return Transducer(first.states * second.states, step)


def _marks_after(trigger: int, bit: int) -> Transducer:
    """Sets ``bit`` in insults and threats up to REACH words after ``trigger``.

    Such words are pairs (INSULT, bits so far); all other symbols pass unchanged.
    """

    def step(left: int, symbol):
        if symbol == trigger:
            return REACH, (symbol,)
        if isinstance(symbol, tuple) and left:
            symbol = (symbol[0], symbol[1] | bit)
        return max(0, left - 1), (symbol,)

    return Transducer(REACH + 1, step)


def _aimed() -> Transducer:
    """Emits each match once it is known whether the clause names a target: at the target or at the clause's end.

    State 0: nothing read; 1: target read; 2 and up: matches wait, of which only the
    latest is kept in the state, as earlier ones are emitted when the next arrives.
    """

    def step(state: int, symbol):
        if symbol == END:
            return 0, ((state - 2,) if state > 1 else ())
        if symbol == TARGET:
            return 1, ((state - 2 + 8,) if state > 1 else ())
        if isinstance(symbol, tuple):
            if state == 1:
                return 1, (symbol[1] + 8,)
            return symbol[1] + 2, ((state - 2,) if state > 1 else ())
        return state, ()

    return Transducer(10, step)


GRAMMAR = compose(compose(_marks_after(NEGATION, 2), _marks_after(REPORT, 4)), _aimed())


def matches(symbols: Iterable) -> list[int]:
    """Kinds of match in one clause of symbols."""
    state, out = 0, []
    for s in (*symbols, END):
        state, emitted = _ARCS[state, s]
        out += emitted
    return out


_INPUT = {OTHER: OTHER, INSULT: (INSULT, 0), THREAT: (THREAT, 1), TARGET: TARGET, NEGATION: NEGATION, REPORT: REPORT, END: END}
_ARCS = {(q, s): GRAMMAR.step(q, _INPUT[s]) for q, s in product(range(GRAMMAR.states), _INPUT)}


def _start_weights() -> np.ndarray:
    """An aimed match weighs most, a negated or reported one little; the last number is the bias."""
    kind = np.arange(KINDS)
    return np.append((3.0 + 2.0 * (kind & 8 > 0)) * np.where(kind & 6, 0.2, 1.0), -2.5)


@dataclass
class Grammar:
    """Words' symbols, stems of further insults with how strongly they count, and the weights of the kinds of match."""

    symbols: dict[str, int]
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=_start_weights)

    @classmethod
    def given(cls) -> Grammar:
        lists = ((REPORTS, REPORT), (NEGATIONS, NEGATION), (TARGETS, TARGET), (THREATS, THREAT), (INSULTS, INSULT))
        return cls({w: symbol for words, symbol in lists for w in words.split()})


def _hash_of(words: list[str]) -> np.ndarray:
    return hashes(split(pa.array(words, pa.string()), LETTERS_DIGITS))


# Marks that end a clause; an apostrophe or hyphen doesn't.
_CLAUSE_END = np.isin(np.arange(256), np.frombuffer(b".,;:!?()[]\n", np.uint8))


class Reader:
    """Finds the matches of whole texts; only clauses that hold an insult or threat are read by the machine."""

    def __init__(self, grammar: Grammar):
        words = list(grammar.symbols)
        h = _hash_of(words)
        order = np.argsort(h)
        self.h = h[order]
        self.symbol = np.array([grammar.symbols[w] for w in words], np.int8)[order]
        by_size = defaultdict(dict)
        for stem, strength in grammar.stems.items():
            by_size[len(stem.encode())][stem] = strength
        self.stems = []
        for size, stems in by_size.items():
            h = _hash_of(list(stems))
            order = np.argsort(h)
            self.stems.append((size, h[order], np.array(list(stems.values()))[order]))

    def _symbols(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol and strength."""
        h = hashes(words)
        i = np.minimum(np.searchsorted(self.h, h), len(self.h) - 1)
        symbol = np.where(self.h[i] == h, self.symbol[i], np.int8(OTHER))
        strength = np.ones(len(h))
        for size, stems, strengths in self.stems:
            long = np.flatnonzero(words.end - words.start >= size)
            start = words.start[long]
            h = hashes(Words(words.data, start, start + size, words.first))
            i = np.minimum(np.searchsorted(stems, h), len(stems) - 1)
            found = stems[i] == h
            symbol[long[found & (symbol[long] != THREAT)]] = INSULT
            strength[long[found]] = np.maximum(strength[long[found]], strengths[i[found]])
        return symbol, strength

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text and kind of match the sum of the matching clauses' strengths, damped."""
        words = split(texts, LETTERS_DIGITS, lower=True)
        out = np.zeros((len(texts), KINDS))
        symbol, strength = self._symbols(words)
        at = np.flatnonzero((symbol == INSULT) | (symbol == THREAT))
        if len(at):
            self._read(words, symbol, strength, at, out)
        return np.log1p(out)

    def _read(self, words: Words, symbol: np.ndarray, strength: np.ndarray, at: np.ndarray, out: np.ndarray) -> None:
        clause = np.cumsum(_CLAUSE_END[words.data], dtype=np.int64)[words.start]
        text = np.searchsorted(words.first, at, side="right") - 1
        low = np.maximum(np.searchsorted(clause, clause[at]), words.first[text])
        high = np.minimum(np.searchsorted(clause, clause[at], side="right"), words.first[text + 1])
        for t, a, b in np.unique(np.stack([text, low, high], axis=1), axis=0).tolist():
            most = strength[a:b].max()
            for kind in matches(symbol[a:b].tolist()):
                out[t, kind] += most


def _learned_stems(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Beginnings of words that give toxic texts away, with strengths.

    The stem that explains most toxic texts comes first; the next must explain texts
    that hold none so far.  So words that merely accompany others aren't taken, such as
    those that copies of one text share.
    """

    def stems(text: str) -> set[str]:
        words = split(pa.array([text], pa.string()), LETTERS_DIGITS, lower=True)
        data = words.data.tobytes()
        distinct = {data[a:b] for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)}
        return {w[:k] for w in map(bytes.decode, distinct) for k in range(STEM[0], min(STEM[1], len(w)) + 1)}

    support = Counter()
    for i in np.flatnonzero(toxic):
        support.update(stems(texts[i]))
    holders = {w: [] for w, count in support.items() if count >= MIN_SUPPORT}
    del support
    clean = Counter()
    for i, text in enumerate(texts):
        found = stems(text) & holders.keys()
        if toxic[i]:
            for w in found:
                holders[w].append(i)
        else:
            clean.update(found)
    n, m = toxic.sum(), (~toxic).sum()
    odds = {w: np.log((len(t) + 0.5) / (n + 1)) - np.log((clean[w] + 0.5) / (m + 1)) for w, t in holders.items()}
    odds = {w: float(x) for w, x in odds.items() if x >= MIN_LOG_ODDS}
    left, out = np.array(toxic), {}
    while odds:
        gain = {w: int(left[holders[w]].sum()) for w in odds}
        best = max(gain, key=lambda w: (gain[w], odds[w], len(w), w))
        if gain[best] < MIN_SUPPORT:
            break
        out[best] = min(2.0, odds.pop(best) / MIN_LOG_ODDS)
        left[holders[best]] = False
    return out


def _fitted(x: np.ndarray, toxic: np.ndarray, start: np.ndarray, hold: float = 1.0, steps: int = 300) -> np.ndarray:
    """Logistic regression that stays near ``start`` where the texts say little."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - toxic) + hold * (w - start)
        curve = (x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(len(w))
        move = np.linalg.solve(curve, gradient)
        w -= move
        if np.abs(move).max() < 1e-6:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, may_learn: Callable[[Column], Column] | None = None, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """A grammar from labelled texts; without labels of both classes, the given one.

    At most ``sample_rows`` rows of each class are used, those whose keys hash lowest.
    ``may_learn`` restricts the keys.
    """
    known = labels.select(F.col(key).alias("__key"), F.col(label).cast("boolean").alias("__toxic")).dropna()
    if may_learn is not None:
        known = known.filter(may_learn(F.col("__key")))
    known = known.orderBy(F.xxhash64("__key"), "__key")
    chosen = known.filter("__toxic").limit(sample_rows).union(known.filter("not __toxic").limit(sample_rows))
    rows = docs.join(F.broadcast(chosen), F.col(key) == F.col("__key")).select(F.col(text).alias("text"), "__toxic")
    # Keys may repeat; texts that many rows share teach no more than one.
    rows = rows.distinct().orderBy(F.xxhash64("text"), "text", "__toxic").limit(2 * sample_rows).toPandas()
    toxic = rows["__toxic"].to_numpy(bool)
    grammar = Grammar.given()
    if toxic.all() or not toxic.any():
        return grammar
    grammar.stems = _learned_stems(list(rows["text"]), toxic)
    x = Reader(grammar).features(pa.array(rows["text"], pa.string()))
    grammar.weights = _fitted(x, toxic, grammar.weights)
    return grammar


def score(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; it replaces one of that name.

    A null or empty text scores as one without matches.
    """
    names = [c for c in docs.columns if c != "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(grammar)
        for piece in pieces(batches, text):
            x = reader.features(piece.column(text))
            found = 1 / (1 + np.exp(-(x @ grammar.weights[:-1] + grammar.weights[-1])))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in names), pa.array(found)], [*names, "score"])

    rows = docs.select(*names)
    return rows.mapInArrow(run, rows.withColumn("score", F.lit(0.0)).schema)
