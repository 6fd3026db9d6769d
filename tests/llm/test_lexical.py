"""Ranked search against scores worked out for every document."""

import math
import re
from collections import Counter

import numpy as np

from farebox.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def everything(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    held = [(doc_id, words) for doc_id, words in held if words]
    many, total = len(held), sum(sum(w.values()) for _, w in held)
    holding = Counter(t for _, w in held for t in w)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, query in wanted.items():
        scores = []
        for doc_id, words in held:
            m = 50 + 50 * sum(words.values()) * many // total
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * holding[t] + 1))) * (10**9 * words[t] // (1000 * words[t] + 20 * m)) for t in query if t in words)
            scores += [(-score, doc_id)] * (score > 0)
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, sf001, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    docs += [(9000 + i, docs[0][1]) for i in range(70)] + [(9000, "Ähre ÄHRE 12x"), (9001, None), (9002, " .,-"), (None, "lost"), (9003, "x" * 9000)]
    items += [(items[0][0], "and of the"), (None, "ähre Ähre"), (7000, None), (7001, "?!"), (7002, "nosuchword"), (7003, docs[0][1])]
    monkeypatch.setattr(lexical, "BLOCK", 4)
    monkeypatch.setattr(lexical, "CELLS", 1 << 16)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = everything(docs, items, 20)
    for query_bytes in (1 << 20, 2000):
        found = lexical.rank_documents(table, asked, k=20, first=3, query_bytes=query_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert lexical.rank_documents(table.limit(0), asked).count() == 0 == lexical.rank_documents(table, asked.limit(0)).count()


def test_blocks_are_skipped_only_below_the_known_score():
    random = np.random.default_rng(4)
    topic = random.integers(0, 8, 2000)
    held = random.random((2000, 80)) < np.where(np.arange(80) // 10 == topic[:, None], 0.5, 0.02)
    rows, terms = np.nonzero(held)
    impacts = random.integers(1, 1000, len(rows))
    weights = random.integers(1, 5000, 80).astype(np.float64)
    queries = [np.sort(random.choice(80, 6, replace=False)) for _ in range(30)]
    dense = np.zeros((2000, 80))
    dense[rows, terms] = impacts
    search = lexical.Search(queries, weights, np.zeros(30), 10)
    for start in range(0, 2000, 500):
        here = (rows >= start) & (rows < start + 500)
        search.add(np.arange(start, start + 500), rows[here] - start, terms[here], impacts[here])
    for q, query in enumerate(queries):
        scores = dense[:, query] @ weights[query]
        assert search.ids[q].tolist() == np.lexsort((np.arange(2000), -scores))[:10].tolist()
