"""Ties, very long and untidy texts, clashing column names, and the columns of every job."""

import time

import numpy as np
import pytest

from farebox.llm import identifiers, languages, main_text, mixing, near_duplicates, nearest, packing, perplexity, quality
from farebox.llm.html_blocks import blocks


def test_equal_scores_go_by_id_in_trees_of_many_leaves():
    random = np.random.default_rng(6)
    for vectors in (np.ones((3000, 4), int), random.integers(-2, 3, (3000, 4)), np.repeat(np.eye(4, dtype=int) * 3, 750, axis=0)):
        ids = random.permutation(3000)
        tree = nearest.Tree(ids, vectors, leaf=100)
        queries = np.array([[1, 1, 1, 1], [0, 1, 0, -1], [0, 0, 0, 0]])
        scores, found = tree.search(np.full(3, -1), queries, np.full(3, -np.inf), 20)
        for query, row, best in zip(queries, scores, found, strict=True):
            order = np.lexsort((ids, -(vectors @ query)))[:20]
            assert best.tolist() == ids[order].tolist() and row.tolist() == (vectors @ query)[order].tolist()


def test_text_after_stray_quotes_and_unclosed_elements_stays():
    # Untidy markup made up for the test.
    page = "<p><a title='it's'>Read</a> this. I don't know. More text here.</p><p>Next</p>"
    assert [text for text, _, _ in blocks(page)] == ["Read this. I don't know. More text here.", "Next"]
    assert [text for text, _, _ in blocks("<p data-a=\"x > 'y\">One</p><p class = 'a>b'>Two</p><p =\"c\">Three")] == ["One", "Two", "Three"]
    start = time.monotonic()
    assert len(blocks("<div class=a>x<b>y</i>" * 40_000)) == 40_000
    assert time.monotonic() - start < 20


def test_long_texts_take_seconds():
    # Addresses made up for the test.
    start = time.monotonic()
    text = " ".join(f"a{i}@example.com" for i in range(200_000)) + " jane (at) example (dot) com" + " " * 1_000_000 + "x [ " + "y" * 500_000
    spans = identifiers.find_spans(text)
    assert len(spans) == 200_001 and [text[s:e] for _, s, e, plain in spans if not plain][0].startswith("jane")
    assert time.monotonic() - start < 60


def test_near_duplicates_keep_columns_of_any_name(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words, "a", 1, 2.0), (2, words + " more", "b", 3, None), (3, "other text", None, 5, 6.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, node int, root double")
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).collect())) == [rows[0], rows[2]]
    found = near_duplicates.group_documents(docs)
    assert found.columns == ["doc_id", "text", "node", "root", "n_shingles", "component_id", "kept"]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}


JOBS = {
    nearest.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    main_text.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    packing.packed_documents: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    identifiers.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
    mixing.mixed_documents: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    quality.document_quality: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    near_duplicates.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    perplexity.document_perplexity: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,score:double",
    languages.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_their_columns_for_every_row(spark, odd, job):
    found = job(spark, odd)
    assert JOBS[job] in found.schema.simpleString()
    rows = found.toPandas()
    if "doc_id" in found.columns:
        assert set(rows["doc_id"]) == {r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    assert len(rows) and not rows.drop(columns=[c for c in ("url", "source", "distance") if c in rows]).isna().any().any()
