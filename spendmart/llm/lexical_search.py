"""Ranked lexical search: the best documents for each of many queries, in whole-number scores.

A document's impact for a term is what the term adds to the score of a query that has it.
Documents are taken in blocks.  Each one's impacts are hashed to SKETCH_COLUMNS coordinates, and
each coordinate keeps their maximum, so looking up the terms of a query gives an upper
bound of its score.  One matrix product looks up all queries in all documents of a block.
Documents are then scored exactly by descending bound, until the bounds fall below the worst score
that a query's best documents have so far.  Each task keeps the best it has seen, and
the best of those are the result.

Queries are searched for in groups of bounded size, so what every task holds is
bounded.  Terms that no query of a group has add to no score, and need no place in a sketch.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.session import new_run_dir, stage

GROUP_TERMS, GROUP_QUERIES = 200_000, 4096
SKETCH_COLUMNS = 4096
BLOCK_DOCS = 1024
#: Sums in single precision may come out this much too low.
SLACK = 1.001
#: A-Z lower-cased; other ASCII characters but digits and letters become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))



def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    """A term's weight, from how many of all documents have it."""
    return int(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, times: np.ndarray, terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What terms add to a score that come so many times in a document of so many terms."""
    length = 100 - 75 + 75 * terms * documents // all_terms
    return weights * (1_000_000_000 * times // (1000 * times + 8 * length))


class QueryGroup:
    """Queries that are searched for together: their terms, numbered, and each one's own."""

    def __init__(self):
        self.ids: list = []
        self.terms: list[Counter] = []
        self.numbers: dict[bytes, int] = {}

    def add(self, query_id: object, terms: list[bytes]) -> None:
        self.ids.append(query_id)
        self.terms.append(Counter(self.numbers.setdefault(t, len(self.numbers)) for t in terms))

    def is_full(self) -> bool:
        return len(self.numbers) >= GROUP_TERMS or len(self.ids) >= GROUP_QUERIES


def grouped(queries: DataFrame) -> Iterator[QueryGroup]:
    group = QueryGroup()
    for query_id, text in queries.toLocalIterator():
        if terms := terms_of(text):
            group.add(query_id, terms)
        if group.is_full():
            yield group
            group = QueryGroup()
    if group.ids:
        yield group


def corpus_counts(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and the documents that hold each of the numbered terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, all_terms, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text)
                documents, all_terms = documents + bool(terms), all_terms + len(terms)
                holding.update(numbers.keys() & set(terms))
        rows = [(-1, documents), (-2, all_terms), *((numbers[t], n) for t, n in holding.items())]
        yield pd.DataFrame(rows, columns=["term", "n"])

    counted = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counted.collect()}  # one row per term of the group
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(i, 0) for i in range(len(numbers))], "i8")


class Best:
    """The best documents found so far for each query of a group."""

    def __init__(self, queries: int, most: int):
        self.most, self.rows = most, [[] for _ in range(queries)]
        self.least = np.ones(queries)

    def offer(self, query: int, doc_id: int, score: int) -> None:
        rows = self.rows[query]
        insort(rows, (-score, doc_id))
        if len(rows) >= self.most:
            del rows[self.most :]
            self.least[query] = -rows[-1][0]


def search_group(docs: DataFrame, group: QueryGroup, most: int) -> DataFrame:
    """query (its number in the group), doc_id, score: the ``most`` best of every task."""
    documents, all_terms, holding = corpus_counts(docs, group.numbers)
    weights = np.array([term_weight(documents, int(h)) for h in holding], "i8")
    numbers, own = group.numbers, group.terms

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        column = np.array([xxhash.xxh3_64_intdigest(t) % SKETCH_COLUMNS for t in numbers])
        lookup = np.zeros((SKETCH_COLUMNS, len(own)), "f4")
        for query, terms in enumerate(own):
            for term, times in terms.items():
                lookup[column[term], query] += times
        best = Best(len(own), most)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_DOCS):
                search_block(batch.iloc[at : at + BLOCK_DOCS], column, lookup, best)
        rows = [(query, doc_id, -score) for query, found in enumerate(best.rows) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"], dtype="i8")

    def search_block(block: pd.DataFrame, column: np.ndarray, lookup: np.ndarray, best: Best) -> None:
        rows, held, times, sizes = [], [], [], []
        for row, text in enumerate(block["text"]):
            terms = terms_of(text)
            found = [(numbers[t], n) for t, n in Counter(terms).items() if t in numbers]
            rows.append(len(found))
            sizes.append(len(terms))
            held += [t for t, _ in found]
            times += [n for _, n in found]
        if not held:
            return
        starts, held = np.cumsum([0, *rows]), np.array(held)
        row = np.repeat(np.arange(len(rows)), rows)
        impact = impacts(weights[held], np.array(times, "i8"), np.array(sizes, "i8")[row], documents, all_terms)
        sketches, rising = np.zeros((len(rows), SKETCH_COLUMNS), "f4"), np.argsort(impact, kind="stable")
        sketches[row[rising], column[held[rising]]] = impact[rising]  # the last, so the highest, stays
        bounds = (sketches @ lookup).T * SLACK
        doc_ids, exact = block["doc_id"].tolist(), {}
        for query in np.flatnonzero((bounds >= best.least[:, None]).any(1)).tolist():
            bound = bounds[query]
            able = np.flatnonzero(bound >= best.least[query])
            for doc in able[np.argsort(-bound[able], kind="stable")].tolist():
                if bound[doc] < best.least[query]:
                    break
                if doc not in exact:
                    one = slice(starts[doc], starts[doc + 1])
                    exact[doc] = dict(zip(held[one].tolist(), impact[one].tolist(), strict=True))
                score = sum(times * exact[doc].get(term, 0) for term, times in own[query].items())
                if score >= best.least[query]:
                    best.offer(query, doc_ids[doc], score)

    return docs.mapInPandas(search, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents of ``docs`` (doc_id, text) with the highest scores above 0 for each of ``queries``.

    ``queries`` has an id and a text.  Returns its id column, rank (from 1), doc_id and score; equal scores are
    ranked by doc_id.  A missing or empty text has no terms: no document is found by it, and it
    doesn't count as a document.  Documents without an id are left out of everything.  Each row is a query or
    document of its own, so repeated ones come repeatedly.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "lexical-search")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    query_id = queries.schema[0]
    found = []
    for group in grouped(queries.select(*queries.columns[:2])):
        ids = spark.createDataFrame(list(enumerate(group.ids)), f"query long, `{query_id.name}` {query_id.dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = search_group(docs, group, most).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        found.append(stage(spark, ranked.join(F.broadcast(ids), "query").select(query_id.name, "rank", "doc_id", "score"), run, "found"))
    return reduce(DataFrame.union, found, spark.createDataFrame([], f"`{query_id.name}` {query_id.dataType.simpleString()}, rank int, doc_id long, score long"))
