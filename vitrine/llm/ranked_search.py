"""The highest-scoring documents of a corpus for each query, by the Best Position Algorithm.

The index holds blocks of documents.  For each term a block lists its documents by
falling impact, and says where in the list a document stands.  A search reads the
lists of a query's terms from the top.  Every document met is at once looked up in all
other lists, and its places there count as seen too.  No unseen document can score more
than the first unseen places together, so reading stops when these lie strictly below
the last score wanted.

Impacts are whole numbers, as are the terms' weights, so equal documents tie exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.blocks import FEW_BLOCKS, met
from vitrine.llm.words import LETTERS_DIGITS, joined, pieces, split
from vitrine.llm.work import saved

# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Text of an index block.  A task holds few blocks at once, however many it writes or reads.
PIECE_BYTES = 4 << 20
HELD_BLOCKS = 2
QUERY_ITEMS = 256
QUERY_TERMS = 100_000
# Places read from each list at first; later rounds read twice as many.
FIRST_READ = 32


@dataclass(frozen=True)
class Index:
    """Blocks of impact lists, and the number of documents with a term."""

    blocks: DataFrame
    n_docs: int


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        n = split(piece.column("text"), LETTERS_DIGITS, lower=True).counts
        yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])], ["docs", "terms"])


def _binary(x: np.ndarray) -> pa.Array:
    return pa.array([x.astype("<i4").tobytes()], pa.binary())


def _lists(n_docs: int, n_terms: int):
    """Impact lists of each piece of documents, given how many documents and terms the corpus has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for piece in pieces(batches, "text", PIECE_BYTES):
            piece = piece.sort_by("key")  # so that ties go by key
            words = split(piece.column("text"), LETTERS_DIGITS, lower=True)
            n = words.counts
            if not n.any():
                continue
            data, start, _ = joined(words)  # a space ends each word
            edges = np.append(start, len(data)).astype(np.int64)
            found = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
            place = found.indices.to_numpy().astype(np.int64) * len(n) + np.repeat(np.arange(len(n)), n)
            place, tf = np.unique(place, return_counts=True)
            term, doc = np.divmod(place, len(n))
            length = 50 + 50 * n * n_docs // n_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])  # below 2 ** 20
            falling = np.argsort((term << 20) - impact, kind="stable")
            ends = np.cumsum(np.bincount(term, minlength=len(found.dictionary)))
            terms = pc.binary_slice(found.dictionary.cast(pa.binary()), 0, -1).cast(pa.string())
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (piece.column("key"), terms)]
            begin = (ends - np.bincount(term))[term]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, *map(_binary, (ends, doc, impact, falling - begin))], ["block", "keys", "terms", "ends", "docs", "impacts", "falling"])
            block += 1

    return run


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Index:
    """Impact lists of all terms of all whole texts; a null text has no terms.

    Repeated keys count as documents of their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = rows.select("text").mapInArrow(_sizes, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"block long, keys array<{kind}>, terms array<string>, ends binary, docs binary, impacts binary, falling binary"
    return Index(saved(rows.mapInArrow(_lists(total[0] or 0, total[1] or 1), schema), "impact-lists", group_rows=HELD_BLOCKS), total[0] or 0)


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<i4").astype(np.int64)


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of an index block each term of a query block occurs."""
    for batch in batches:
        for i in range(batch.num_rows):
            wanted, size = batch.column("wanted")[i].values, np.diff(_numbers(batch.column("ends")[i]), prepend=0)
            at = pc.index_in(wanted, value_set=batch.column("terms")[i].values)
            has = at.is_valid()
            n = pa.array(size[at.drop_null().to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), batch.column("queries")[i].as_py())), wanted.filter(has), n], ["queries", "term", "df"])


class _Block:
    """The impact lists of one index block."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.ends, self.docs, self.impacts, self.falling = (_numbers(row[c]) for c in ("ends", "docs", "impacts", "falling"))
        self.n = len(row["keys"].values)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents, with scores, among which are all of the block's ``k`` best that score ``floor`` or more."""
        begin = np.where(terms > 0, self.ends[terms - 1], 0)
        size = self.ends[terms] - begin
        stop = np.cumsum(size)
        first = stop - size
        total, which = int(stop[-1]), np.repeat(np.arange(len(terms)), size)
        at = np.arange(total) + (begin - first)[which]
        spot = which * self.n + self.docs[at]  # ascending: where to find a document in a list
        order = self.falling[at] + first[which]  # lists by falling impact, as places of ``spot``
        value = (self.impacts[at] * weights[which])[order]
        doc = self.docs[at][order]
        rank = np.empty(total, np.int64)  # place of each ``spot`` in its falling list
        rank[order] = np.arange(total)
        seen, known = np.zeros(total + 1, bool), np.zeros(self.n, bool)
        unseen = first.copy()  # the first unseen place of each list
        value = np.append(value, 0)
        docs, scores, kth = [], [], floor
        lists, read = np.arange(len(terms))[:, None] * self.n, FIRST_READ
        while (unseen < stop).any() and value[np.where(unseen < stop, unseen, total)].sum() >= kth:
            ranges = [doc[a : min(a + read, b)] for a, b in zip(unseen.tolist(), stop.tolist(), strict=True)]
            new = np.unique(np.concatenate(ranges))
            new = new[~known[new]]
            known[new] = True
            wanted = (lists + new).ravel()
            found = np.minimum(np.searchsorted(spot, wanted), total - 1)
            places = np.where(spot[found] == wanted, rank[found], total)
            seen[places] = True
            seen[total] = False  # ends the search below
            docs.append(new)
            scores.append(value[places].reshape(len(terms), -1).sum(0))
            for i, (a, b) in enumerate(zip(unseen.tolist(), stop.tolist(), strict=True)):
                unseen[i] = min(a + int(seen[a:].argmin()), b)
            every = np.concatenate(scores)
            if len(every) >= k:
                kth = max(floor, int(np.partition(every, len(every) - k)[len(every) - k]))
            read *= 2
        if not docs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        keep = scores >= max(kth, 1)
        return docs[keep], scores[keep]


def _asked(items: list[dict], weights: list[dict]) -> tuple[list, pa.Array, np.ndarray, dict]:
    """A query block's items with places in its list of terms, these terms, their weights, and room for the items' best scores."""
    weight = {x["term"]: x["weight"] for x in weights if x["weight"]}
    place = {t: i for i, t in enumerate(weight)}
    found = [(x["item"], np.array([place[t] for t in x["terms"] if t in place], np.int64)) for x in items]
    return found, pa.array(list(weight), pa.string()), np.fromiter(weight.values(), np.int64, len(weight)), {}


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, tuple] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                if row["queries"].as_py() not in blocks:
                    if len(blocks) >= FEW_BLOCKS:
                        blocks.clear()
                    blocks[row["queries"].as_py()] = _asked(row["items"].as_py(), row["weights"].as_py())
                items, wanted, weight, top = blocks[row["queries"].as_py()]
                term = pc.index_in(wanted, value_set=row["terms"].values).fill_null(-1).to_numpy()
                block = _Block(row)
                found = []
                for item, terms in items:
                    terms = terms[term[terms] >= 0]
                    if not len(terms):
                        continue
                    before = top.get(item, np.zeros(0, np.int64))
                    docs, scores = block.best(term[terms], weight[terms], k, int(before[0]) if len(before) == k else 0)
                    order = np.lexsort((docs, -scores))[:k]
                    found.append((item, docs[order], scores[order]))
                    top[item] = np.sort(np.concatenate([before, scores[order]]))[-k:]
                if found:
                    ids = pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]), pa.int64())
                    keys = row["keys"].values.take(pa.array(np.concatenate([x[1] for x in found])))
                    yield pa.RecordBatch.from_arrays([ids, keys, pa.array(np.concatenate([x[2] for x in found]))], ["item", "key", "score"])

    return run


def _terms(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), 0))


def search(index: Index, items: DataFrame, k: int = 50, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(item, rank, key, score)``: for each row of ``items`` its ``k`` best documents with a score above 0.

    Equal scores go by ascending key.  An item without text finds nothing; repeated items are each answered.
    """
    spark = items.sparkSession
    rows = items.select(F.col(key).alias("name"), _terms(F.col(text)).alias("terms")).filter(F.size("terms") > 0)
    rows = saved(rows.withColumn("item", F.monotonically_increasing_id()), "items")
    size = rows.agg(F.count("*"), F.sum(F.size("terms"))).first()
    kind, name = index.blocks.schema["keys"].dataType.elementType, rows.schema["name"].dataType.simpleString()
    if not size[0] or not index.n_docs:
        return spark.createDataFrame([], f"item {name}, rank int, key {kind.simpleString()}, score long")
    parts = max(-(-size[0] // QUERY_ITEMS), -(-size[1] // QUERY_TERMS))
    rows = rows.withColumn("queries", F.pmod(F.xxhash64("item"), F.lit(parts)))
    wanted = rows.select("queries", F.explode("terms").alias("term")).distinct().groupBy("queries").agg(F.collect_list("term").alias("wanted"))
    counted = met(index.blocks.select("block", "terms", "ends"), "block", saved(wanted, "query-terms"))
    df = counted.mapInArrow(_frequencies, "queries long, term string, df long").groupBy("queries", "term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * index.n_docs + 2) / (2.0 * F.col("df") + 1)))
    weights = df.groupBy("queries").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("weights"))
    queries = saved(rows.groupBy("queries").agg(F.collect_list(F.struct("item", "terms")).alias("items")).join(weights, "queries"), "queries")
    found = met(index.blocks, "block", queries).mapInArrow(_search(k), f"item long, key {kind.simpleString()}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.join(rows.select("item", "name"), "item").select(F.col("name").alias("item"), "rank", "key", "score")
