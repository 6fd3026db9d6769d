"""Vector search, web pages and conversations, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import main_text, nearest
from farebox.llm.html_blocks import blocks
from farebox.llm.preferences import format_preferences


def test_matches_are_those_of_all_pairs(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-9, 9, (600, 6))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (900, None), (901, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest.top_matches(frame, F.col("vec_id") % 20 == 0, k=7, shard=100).collect()
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:7]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert got == [(k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert nearest.top_matches(frame.limit(0), F.lit(True)).count() == 0


def test_large_components_keep_their_value():
    vectors = np.array([[2**33, 1], [5, 2], [-(2**34), 3]])
    tree = nearest.Tree(np.arange(3), vectors)
    scores, found = tree.search(np.array([9]), np.array([[1, 1]]), np.array([-np.inf]), 3)
    assert (scores[0].tolist(), found[0].tolist()) == ([2**33 + 1, 7, 3 - 2**34], [0, 1, 2])


def test_blocks_of_untidy_markup():
    # Unclosed and nested elements made up for the test.
    page = "<head><title>t</title></head><p>a &amp;\n b<p class='x y'>c<br>d<script>if (a<b) '</p>'</script><ul><li>e<li><a href='>'>f</a></ul><!-- g"
    assert [(text, linked) for text, _, linked in blocks(page)] == [("a & b", 0), ("c d", 0), ("e", 0), ("f", 1)]
    assert blocks(None) == blocks("") == []


@pytest.mark.parametrize(
    "page",
    [  # Pages made up for the test.
        "<html><head><meta charset=utf-8><title>t</title><style>a{}</style><body><p>Text</p></body></html>",
        "<head class='x'><title>t</title><p>Text",
        "<head><title>t</title></head><svg width='5'/><p>Text</p>",
        "<object data='x'><p>Text</p>",
        "<svg><text>drawn</text></svg><svg/><p>Text</p><svg><text>drawn</text></svg>",
    ],
)
def test_elements_without_end_tag_leave_the_rest_of_the_page(page):
    assert [text for text, _, _ in blocks(page)] == ["Text"]


def test_labeller_finds_the_article_on_unseen_layouts(spark):
    layouts = [main_text.Layout(seed) for seed in range(50_000, 50_100)]
    pages = [blocks(x.html) for x in layouts]
    labels = main_text.trained_labeller().label(pages)
    right = [(b[0] in x.main) == y for x, page, label in zip(layouts, pages, labels, strict=True) for b, y in zip(page, label, strict=True)]
    assert np.mean(right) > 0.98
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<nav><a href='/'>Home</a></nav><article><h1>T</h1><p>Some text here.</p></article>")], "main_text long, html string")
    found = main_text.extract_main_text(rows.withColumnRenamed("main_text", "page_id"))
    assert [r["main_text"] for r in found.orderBy("page_id").collect()] == ["", "", "T\nSome text here."]


@pytest.fixture(scope="module")
def turns(spark):
    # Conversations made up for the test.
    sides = {
        1: ([("user", "hi"), ("assistant", "good day")], [("user", "hi"), ("assistant", "go away")]),
        2: ([("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "b"), ("user", None)]),
        3: ([(None, "x")], []),
    }
    rows = [(pair, side == 0, turn, *said) for pair, both in sides.items() for side, one in enumerate(both) for turn, said in enumerate(one)]
    return spark.createDataFrame(rows + rows[:1], "pair_id long, chosen boolean, turn long, role string, text string")


def test_preferences_share_their_longest_prefix(turns):
    found = {r["pair_id"]: r for r in format_preferences(turns).collect()}
    first = found[1]
    assert first["prompt"] == "<|user|>\nhi<|end|>\n"
    assert first["chosen"]["text"] == "<|assistant|>\ngood day<|end|>\n"
    (span,) = first["rejected"]["learned"]
    assert first["rejected"]["text"][span["start"] : span["end"]] == "go away<|end|>\n"
    assert (found[2]["common_turns"], found[2]["chosen"]["text"], found[2]["rejected"]["learned"]) == (2, "", [])
    assert (found[3]["common_turns"], found[3]["rejected"]["text"]) == (0, "")
    assert format_preferences(turns.limit(0)).count() == 0
