"""Ranked lexical search of many queries at once.

Queries share words, so their scores share sums.  Instead of scoring query by query:

1. **Postings.** One pass over the texts saves how often each document has each
   query term, and counts documents and terms.
2. **Shared sets.** Sets of terms that several queries have in common are mined
   from pairs that often occur together, and pairs of such sets again.  The result
   is a graph: each node is the sum of two others.
3. **Accumulators.** For a run of documents the partial score of each node is
   computed once, and a query adds up the few nodes that it is made of.
4. **Ranks.** Each task keeps its best documents of each query; the best of these
   are the result.

Queries are taken in blocks of bounded size, so neither the graph nor anything sent
to the tasks grows with their number.

Scores follow BM25 with k1 = 0.8 and b = 0.75, in whole numbers: all machines rank
alike, and equal scores come by document id.  A term is a run of letters and digits; every
character beyond ASCII counts as a letter, and only A-Z are made small.

Defined results: a null or empty text has no terms and is never found; an item without
terms that occur finds nothing; repeated item ids are one query with all their terms;
a null id comes last; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contact_quality.llm.text_bytes import byte_weights, text_runs, word_hashes, word_starts
from contact_quality.session import new_run_dir

BEST = 10
#: Distinct terms of the queries that are evaluated together.
BLOCK_TERMS = 50_000
#: Sets of terms become a node if so many queries share them.
SHARED = 3
#: Terms looked at for pairs at a time: those that most queries have.
PAIRED = 2000
#: Documents scored together.
RUN_DOCS = 256
#: Bits of the table that tells query terms from others.
TABLE_BITS = 22
#: Stands for a null doc_id while documents are ranked.
NO_ID = (1 << 63) - 1
FOUND = "item_id long, doc_id long, score long"

_U = np.uint64
_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_WEIGHTS = byte_weights(lower=True)
_WEIGHTS[~_TERM] = 0


def term_counts(column: pa.Array, table: np.ndarray | None = None) -> Iterator[tuple]:
    """(terms in all, distinct terms, how often each) of every text.

    With ``table``, only terms that it has are returned.
    """
    for _, offsets, data in text_runs(column):
        starts = word_starts(~_TERM[data], offsets)
        terms = word_hashes(data, starts, _WEIGHTS)
        owner = np.searchsorted(offsets, starts, "right") - 1
        total = np.bincount(owner, minlength=len(offsets) - 1)
        if table is not None:
            wanted = table[terms >> _U(64 - TABLE_BITS)]
            terms, owner = terms[wanted], owner[wanted]
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        often = np.diff(first, append=len(terms))
        bounds = np.searchsorted(owner[first], np.arange(len(offsets)))
        terms = terms[first].view(np.int64)
        for at, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield int(total[at]), terms[low:high], often[low:high]


def count_terms(rows: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(id, length, terms, counts) of (id, text); with ``wanted``, of its terms only.

    Few others slip through: a table of fixed size tells which terms to keep.
    """
    shared = None
    if wanted is not None:
        cell = F.shiftrightunsigned("term", 64 - TABLE_BITS).alias("cell")
        table = np.zeros(1 << TABLE_BITS, bool)
        table[wanted.select(cell).distinct().toArrow().column(0).to_numpy()] = True
        shared = rows.sparkSession.sparkContext.broadcast(np.packbits(table))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if shared is None else np.unpackbits(shared.value).astype(bool)
        for batch in (x.slice(at, 1000) for x in batches for at in range(0, x.num_rows, 1000)):
            lengths, terms, counts = zip(*term_counts(batch.column(1), table), strict=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0),
                    "length": pa.array(lengths, pa.int64()),
                    "terms": pa.array(terms, pa.list_(pa.int64())),
                    "counts": pa.array(counts, pa.list_(pa.int64())),
                }
            )

    return rows.mapInArrow(count, "id long, length long, terms array<long>, counts array<long>")


@dataclass(frozen=True)
class QueryGraph:
    """Sums that several queries share.

    Node n below ``len(terms)`` is a term's part of the score, times ``repeats``.
    ``layers`` hold the other nodes in order, each the sum of two earlier ones.  Query
    q is the sum of ``nodes[bounds[q]:bounds[q + 1]]``.
    """

    queries: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    weights: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    bounds: np.ndarray


def share_sums(queries: list[np.ndarray], count: int) -> tuple[list, list[np.ndarray]]:
    """Layers of shared pairs, and what remains of each query (a set of node numbers).

    ``count`` is the number of nodes so far.  In a layer, pairs have no node in common,
    so that a query can use all of them.
    """
    layers = []
    while True:
        often = np.bincount(np.concatenate(queries), minlength=count)
        common = np.argsort(-often, kind="stable")[:PAIRED]
        common = common[often[common] >= SHARED]
        place = np.full(count, -1)
        place[common] = np.arange(len(common))
        member = np.zeros((len(queries), len(common)), np.float32)
        for row, nodes in enumerate(queries):
            at = place[nodes]
            member[row, at[at >= 0]] = 1
        together = np.triu(member.T @ member, 1)
        first, second = np.nonzero(together >= SHARED)
        order = np.argsort(-together[first, second], kind="stable")
        taken, pairs = np.zeros(len(common), bool), []
        for a, b in zip(first[order].tolist(), second[order].tolist(), strict=True):
            if not (taken[a] or taken[b]):
                taken[a] = taken[b] = True
                pairs.append((a, b))
        if not pairs:
            return layers, queries
        both = np.array(pairs)
        has = (member[:, both[:, 0]] * member[:, both[:, 1]]).astype(bool)
        left, right = common[both[:, 0]], common[both[:, 1]]
        layers.append((left, right))
        queries = [
            np.concatenate([np.setdiff1d(nodes, [*left[row], *right[row]]), count + np.flatnonzero(row)])
            for nodes, row in zip(queries, has, strict=True)
        ]
        count += len(pairs)


def query_graph(rows: list) -> QueryGraph:
    """The graph of queries given as rows of (id, parts: term, repeats and weight)."""
    number: dict[tuple, int] = {}
    queries = [
        np.array([number.setdefault(tuple(x), len(number)) for x in row.parts], np.int64)
        for row in rows
    ]
    layers, queries = share_sums(queries, len(number))
    terms, repeats, weights = np.array(list(number), np.int64).reshape(-1, 3).T
    return QueryGraph(
        np.array([row.id for row in rows], object),
        terms,
        repeats,
        weights,
        layers,
        np.concatenate(queries),
        np.cumsum([0, *map(len, queries)]),
    )


def query_scores(graph: QueryGraph, parts: np.ndarray) -> np.ndarray:
    """A row per query and a column per document; ``parts`` has a row per term node."""
    size = len(parts)
    nodes = np.empty((size + sum(len(x) for x, _ in graph.layers), parts.shape[1]), np.int64)
    nodes[:size] = parts
    for left, right in graph.layers:
        np.add(nodes[left], nodes[right], out=nodes[size : size + len(left)])
        size += len(left)
    scores = np.zeros((len(graph.queries), parts.shape[1]), np.int64)
    filled = np.flatnonzero(np.diff(graph.bounds))
    if len(filled):
        scores[filled] = np.add.reduceat(nodes[graph.nodes], graph.bounds[filled], axis=0)
    return scores


class BestDocuments:
    """The best documents of each query so far."""

    def __init__(self, queries: int, best: int):
        self._best = best
        self._least = np.ones(queries, np.int64)
        self._held = [np.zeros(0, np.int64)] * 3
        self._waiting: list[tuple[np.ndarray, ...]] = []
        self._size = 0

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in the scores (a row per query) of some documents."""
        query, place = np.nonzero(scores >= self._least[:, None])
        self._waiting.append((query, scores[query, place], docs[place]))
        self._size += len(query)
        if self._size > 4 * self._best * len(self._least):
            self.rows()

    def rows(self) -> list[np.ndarray]:
        """Query numbers, scores and ids, the best first; equal scores by id."""
        columns = zip(self._held, *self._waiting, strict=True)
        query, score, doc = (np.concatenate(x) for x in columns)
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self._best - 1
        self._least[query[last]] = score[last]
        keep = rank < self._best
        self._held = [query[keep], score[keep], doc[keep]]
        self._waiting, self._size = [], 0
        return self._held


def term_weight(documents: int, having: Column) -> Column:
    return F.floor(1000 * F.log((2.0 * documents + 2) / (2 * having + 1))).cast("long")


def best_of_block(
    postings: DataFrame, graph: QueryGraph, documents: int, terms: int, best: int
) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents of the graph's queries."""
    shared = postings.sparkSession.sparkContext.broadcast(graph)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = shared.value
        found = BestDocuments(len(graph.queries), best)
        # Several nodes stand for a term that queries repeat differently.
        names, node = np.unique(graph.terms, return_inverse=True)
        weight = np.zeros(len(names), np.int64)
        weight[node] = graph.weights
        for batch in (x.slice(at, RUN_DOCS) for x in batches for at in range(0, x.num_rows, RUN_DOCS)):
            length = np.asarray(batch.column(1))
            lists = batch.column(2)
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            term, often = np.asarray(lists.flatten()), np.asarray(batch.column(3).flatten())
            at = np.minimum(np.searchsorted(names, term), max(len(names) - 1, 0))
            hit = names[at] == term
            owner, often, at = owner[hit], often[hit], at[hit]
            norm = 25 + 75 * length * documents // terms
            parts = np.zeros((len(names), batch.num_rows), np.int64)
            share = 1_000_000_000 * often // (1000 * often + 8 * norm[owner])
            parts[at, owner] = weight[at] * share
            found.add(query_scores(graph, parts[node] * graph.repeats[:, None]), np.asarray(batch.column(0)))
        query, value, doc = found.rows()
        yield pa.RecordBatch.from_pydict(
            {
                "item_id": pa.array(graph.queries[query], pa.int64()),
                "doc_id": doc,
                "score": value,
            }
        )

    return postings.mapInArrow(score, FOUND)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for each item."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical-search")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asked = items.select(F.col("item_id").cast("long").alias("id"), "text").distinct()
    asked = (
        count_terms(asked)
        .select("id", F.explode(F.arrays_zip("terms", "counts")).alias("part"))
        .groupBy("id", F.col("part.terms").alias("term"))
        .agg(F.sum("part.counts").alias("repeats"))
    )
    asked = saved(asked, "asked")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    postings = saved(count_terms(texts, asked).where("length > 0"), "postings")
    documents, terms = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    having = postings.select(F.explode("terms").alias("term")).groupBy("term")
    having = having.agg(F.count(F.lit(1)).alias("having"))
    blocks = -(-asked.count() // BLOCK_TERMS)
    weight = term_weight(documents, F.col("having")).alias("weight")
    asked = saved(
        asked.join(having, "term").select(
            "id", F.struct("term", "repeats", weight).alias("part"),
            F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).alias("block"),
        ),
        "weighed",
    )
    path = f"{folder}/found"
    spark.createDataFrame([], FOUND).write.parquet(path)
    for block in range(blocks):
        own = asked.where(F.col("block") == block).groupBy("id")
        rows = own.agg(F.sort_array(F.collect_list("part")).alias("parts")).collect()
        if rows:
            found = best_of_block(postings, query_graph(rows), documents, terms, best)
            found.write.mode("append").parquet(path)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        spark.read.parquet(path)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("item_id", "rank", F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), "score")
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    )
