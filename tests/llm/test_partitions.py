"""Vector search over learned partitions against a comparison of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import partitions


def everything(rows, k=5):
    """The best others of every fiftieth id, by comparing all."""
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = np.round((units * units[i]).sum(1), 12)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return found


def search(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = {}
    for r in partitions.nearest_by_parts(table, F.col("vec_id") % 50 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
        assert len(found[r["query_id"]]) == r["rank"]
    return found


def recall(found, expected):
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in best}) / len(best) for q, best in expected.items()])


def test_most_neighbours_are_found_in_few_parts():
    random = np.random.default_rng(1)
    centres = random.normal(size=(200, 32))
    points = centres[random.integers(0, 200, 6000)] + 0.3 * random.normal(size=(6000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    learned, others = points[:4000], points[4000:]
    router = partitions.Router(learned)
    part, routes = router.probabilities(points).argmax(1), router.routes(others)
    near = partitions.neighbours(others, points, 5, np.arange(4000, 6000))
    assert routes[np.arange(2000)[:, None], part[near]].mean() > 0.93
    assert routes.mean() < 0.3
    assert np.bincount(partitions.cut_graph(learned, partitions.neighbours(learned, learned, 10, np.arange(4000)), 16)).max() < 1.2 * 4000 / 16


def test_search_finds_nine_of_ten_neighbours(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.select("vec_id", "embedding").collect()]
    expected = everything(rows)
    found = search(spark, rows, block=60)
    assert found.keys() == expected.keys() and recall(found, expected) >= 0.9
    assert partitions.near_embeddings(spark, sf01).schema.simpleString() == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"


def test_ties_copies_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 8)).astype(np.float32).tolist()
    rows = [(i, base[0] if i % 3 == 0 else base[i % 40]) for i in range(300)]
    assert search(spark, rows, block=50) == everything(rows)
    odd = [(300, None), (350, [0.0] * 8), (400, [None] + [1.0] * 7), (450, [float("nan")] * 8), (500, [float("inf")] * 8), (None, [1.0] * 8), (550, [])]
    assert search(spark, rows + odd) == everything(rows)
    few = [(50, [1.0, 2.0]), (100, [2.0, 1.0]), (100, [3.0, 1.0])]
    assert {q: [i for i, _ in found] for q, found in search(spark, few).items()} == {50: [100, 100], 100: [50]}
    assert search(spark, [(50, [1.0]), (51, [2.0, 0.0])]) == {50: [(51, 1.0)]}
    assert search(spark, odd) == {} == search(spark, [])
