"""Document operators against brute-force versions, on small rows with odd ones among them."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import identifiers, languages, mixing, near_duplicates, packing, perplexity, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"


def made_up_texts() -> list[tuple]:
    """Texts invented for the tests: random words, exact and near copies, junk, NULLs and a long one."""
    r = random.Random(5)
    tongue = {"aa": ["ba", "lo", "mi", "ra"], "bb": ["zu", "kex", "qot", "yy"]}
    rows = []
    for i in range(240):
        lang = "aa" if i % 3 else "bb"
        word = lambda lang=lang: "".join(r.choice(tongue[lang]) for _ in range(r.randint(1, 4)))
        rows.append([i, " ".join(word() for _ in range(r.randint(40, 120))).replace(" ", "\n", 2), lang, f"s{i % 5}", 0, 1])
    for i in range(30):
        words = rows[i % 4][1].split(" ")
        words[r.randrange(len(words))] = "other"
        rows.append([300 + i, " ".join(words), rows[i % 4][2], None if i % 7 == 0 else "s0", 0, 1])
    rows += [[400, None, "aa", "s1", 0, 1], [401, "", None, None, None, None], [402, " \n\t ", "aa", "s1", 0, 1], [403, "One two", "aa", "s1", 0, 1]]
    rows += [[404, rows[7][1], "aa", "s2", 0, 1], [405, "12 ### " * 60, "aa", "s1", 0, 1], [406, "lo ba mi " * 9000, "aa", "s1", 0, 1]]
    return [tuple(x) for x in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_word_statistics_match_a_plain_count(docs, rows):
    found = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.word_statistics(F.col("text")).alias("s")).collect()}
    for doc_id, text, *_ in rows:
        words, places = words_of(text), collections.defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[doc_id]) == expected


def test_quality_keeps_clean_documents_and_drops_outliers(spark, docs, empty):
    r = random.Random(1)
    clean = [(i, " ".join(r.choice(["alpha", "beta", "gamma", "delta", "on", "it"]) + str(r.randrange(99)) for _ in range(80)), "x", "s") for i in range(60)]
    # Symbols added for the test.
    junk = [(100 + i, " ".join(w + "###&&" for w in clean[i][1].split()), "x", "s") for i in range(5)]
    judged = quality.judge_documents(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(60))
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert quality.keep_good_documents(empty).count() == 0


def test_junk_that_is_much_of_a_group_is_dropped(spark):
    # Texts, symbols and repeated passages made up for the test.
    r = random.Random(3)
    text = lambda: [r.choice(["alpha", "beta", "gamma", "delta", "on", "it"]) + str(r.randrange(99)) for _ in range(80)]
    clean = [(i, " ".join(text()), "x", "s") for i in range(120)]
    junk = [(200 + i, " ".join(w + "###&&" for w in text()), "x", "s") for i in range(80)]
    failed = [(400 + i, "### " * 60, "x", "s") for i in range(200)] + [(700, "too short", "y", "s")]
    judged = quality.judge_documents(spark.createDataFrame(clean + junk + failed, "doc_id long, text string, lang string, source string"))
    assert judged.count() == len(clean + junk + failed)
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(120))


def test_components_match_all_pairs(docs, rows, monkeypatch):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    expected = {i: (len(sets[i]), root(i)) for i in sets}
    # The second limit deals every group over several tasks.
    for limit in (near_duplicates.SHINGLES_PER_TASK, 150):
        monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", limit)
        found = near_duplicates.group_documents(docs, words=3, least=0.85).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
        assert sum(r["kept"] for r in found) == len({c for _, c in expected.values()})


def test_large_buckets_give_the_same_components(docs, monkeypatch):
    found = lambda: sorted(near_duplicates.group_documents(docs, words=3, least=0.85).select("doc_id", "component_id").collect())
    expected = found()
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 150)
    monkeypatch.setattr(near_duplicates, "BUCKET", 3)
    assert found() == expected


def test_pages_that_share_a_template_are_not_compared_with_each_other(spark, monkeypatch):
    # Made-up pages: half of each is the same passage, the rest its own.
    r = random.Random(9)
    shared = " ".join(f"t{i}" for i in range(60))
    pages = [(i, shared + " " + " ".join(f"w{r.randrange(10**6)}" for _ in range(30))) for i in range(400)]
    compared, linked = [], near_duplicates._linked

    def counting(rows, *args):
        compared.append(rows.count())
        return linked(rows, *args)

    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 1000)
    monkeypatch.setattr(near_duplicates, "_linked", counting)
    for n in (200, 400):
        found = near_duplicates.group_documents(spark.createDataFrame(pages[:n], "doc_id long, text string"), words=3, least=0.85)
        assert found.where("kept").count() == n
        assert sum(compared) <= n
        compared.clear()


def test_near_duplicates_of_repeated_rows_and_none(docs, empty):
    twice = docs.where("doc_id in (1, 2, 401)").union(docs.where("doc_id in (1, 2)"))
    assert near_duplicates.drop_near_duplicates(twice).count() == 3
    assert near_duplicates.drop_near_duplicates(empty).columns == empty.columns


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def test_plain_identifiers_match_their_patterns():
    r = random.Random(2)
    for _ in range(20_000):
        text = "".join(r.choice("a@.-_+1 2(5)é%") for _ in range(r.randint(1, 40)))
        expected = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in identifiers.plain_spans(text) if s[0] in ("email", "ip")] == expected


@pytest.mark.parametrize(
    ("text", "kind", "part"),
    [  # Identifiers made up for the test.
        ("write joe [at] mail (dot) example (dot) org now", "email", "joe [at] mail (dot) example (dot) org"),
        ("ｊoe@exаmple.org", "email", "ｊoe@exаmple.org"),
        ("call plus one five five five one two three four five ok", "phone", "plus one five five five one two three four five"),
        ("card four one one one 1111 1111 one one one one.", "card", "four one one one 1111 1111 one one one one"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, part):
    assert [(k, text[a:b], plain) for k, a, b, plain in identifiers.find_spans(text)] == [(kind, part, False)]
    assert part not in identifiers.redact(text)


@pytest.mark.parametrize(
    "address",
    [  # Addresses made up for the test.
        "jane (at) example dot com",
        "jane@example dot com",
        "jane at example (dot) com",
        "jane at example dot co dot uk",
        "jane dot doe at example dot com",
        "jane dot doe@example.com",
    ],
)
def test_addresses_with_signs_in_mixed_forms_go_whole(address):
    assert identifiers.redact(f"Mail: {address}, or call.") == "Mail: <EMAIL>, or call."


def test_clean_texts_stay(docs, empty):
    assert identifiers.redact_documents(docs).where("text <> 'x'").count() == docs.where("text is not null").count()
    assert identifiers.redact("look at example.com. one two three") == "look at example.com. one two three"
    assert identifiers.redact_documents(empty).columns == empty.columns


def test_mix_meets_its_targets(docs, rows, empty):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.copies_per_document(sizes).collect()
    assert len(found) == len(rows)
    taken, largest, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sorted(found, key=str) == sorted(mixing.copies_per_document(sizes).collect(), key=str)
    assert mixing.mix_documents(docs).count() == sum(r["copies"] for r in found)
    assert mixing.mix_documents(empty).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 500), (3, "c", 490)], "doc_id long, source string, size long")
    assert {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()} == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3})


def test_packing_is_gapless_and_tight(docs, rows, empty):
    found = sorted((tuple(r) for r in packing.pack_documents(docs).select("sequence_id", "offset", "length", "doc_id", "piece", "start").collect()))
    ends = collections.Counter()
    for sequence, offset, length, *_ in found:
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= packing.CAPACITY
    assert len(ends) <= 1.02 * sum(ends.values()) / packing.CAPACITY + 1
    assert {x[3] for x in found} == {x[0] for x in rows}
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 1_500_000 + "b", "\n" * 1_500_000, "a\n" + "\t" * 1_200_000 + "<|endoftext|> b" + " " * 1_200_000])
def test_long_white_space_has_the_usual_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(packing.tokenizer(f"{folder}/byte_bpe_50k.tiktoken"), text) == expected


def test_language_of_held_out_documents(docs, empty):
    model = languages.train(docs.where("doc_id % 2 = 0"))
    found = languages.predict_languages(docs.where("doc_id % 2 = 1 or doc_id >= 400"), model).collect()
    letters = [r for r in found if re.search("[a-z]", r["text"] or "", re.I)]
    assert np.mean([r["predicted"]["lang"] == r["lang"] for r in letters]) > 0.95
    assert {r["predicted"]["lang"] for r in found if r not in letters} == {"und"}
    assert languages.predict_languages(docs, languages.train(empty)).where("predicted.lang <> 'und'").count() == 0


def test_code_lengths_are_those_of_a_proper_distribution():
    model = languages.ContextModel({"a": languages.count_runs(["abracadabra abba"]), "b": languages.count_runs(["xyzzy"])})
    totals = np.exp2(-model.bits.astype(float)).reshape(-1, model.size, 2).sum(1)
    assert (totals <= 1 + 1e-5).all()


def test_scores_match_a_plain_count(docs, rows, empty):
    training = docs.where("doc_id % 3 <> 0")
    found = {r["doc_id"]: r for r in perplexity.score_texts(docs.select("doc_id", "text"), training.select("text")).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        expected = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert found[i]["base_score"] == pytest.approx(expected)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
    held_out = [r for i, r in found.items() if i % 3 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert perplexity.score_texts(docs, empty.select("text")).count() == len(rows)


def test_infrequent_words_take_the_class_of_their_neighbours(spark, monkeypatch):
    # Made-up words: "n..." stand between "the" and "is", "v..." between "to" and "it", all with the same ending.
    monkeypatch.setattr(perplexity, "FREQUENT", 32)
    rows = [(f"the n{i}x is to v{i}x it",) for i in range(300) for _ in range(2)]
    texts = spark.createDataFrame(rows, "text string")
    lexicon = perplexity.learn_classes(texts, perplexity.frequent_words(perplexity.count_words(texts)))
    rest = perplexity.remaining_words(texts, lexicon, perplexity.neighbour_counts(texts, lexicon)[0])
    group = {r["word"]: r["group"] for r in rest.collect()}
    number = lambda word: int(next(perplexity.tokens(pa.array([word])))[1].view(np.int64)[0])
    nouns, verbs = ({group[number(f"{c}{i}x")] for i in range(300) if number(f"{c}{i}x") in group} for c in "nv")
    assert len(group) == 604 - 32
    assert len(nouns) == len(verbs) == 1
    assert nouns != verbs


def test_words_seen_once_teach_what_surrounds_unseen_ones(spark):
    # Made-up words: each "n..." is seen once, always between "the" and "is".
    texts = spark.createDataFrame([(f"the n{i}x is to it",) for i in range(300)], "text string")
    asked = spark.createDataFrame([(1, "the n900x is to it"), (2, "the is n900x to it")], "doc_id long, text string")
    usual, odd = (r["score"] for r in perplexity.score_texts(asked, texts).orderBy("doc_id").collect())
    assert usual > odd + 3
    assert usual > -1


def test_frequent_words_that_share_a_slot_are_all_kept(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "SLOT_BITS", 3)
    monkeypatch.setattr(perplexity, "FREQUENT", 8)
    counts = perplexity.count_words(spark.createDataFrame([(" ".join(f"w{i}" for i in range(60) for _ in range(i // 6)),)], "text string"))
    lexicon = perplexity.frequent_words(counts)
    ids = next(perplexity.tokens(pa.array([" ".join(f"w{i}" for i in range(54, 60))])))[1]
    slots, own, _ = lexicon.classes(ids)
    assert own.all()
    assert (lexicon.word[slots] == ids).all()
    assert (lexicon.count[slots] == 9).all()


def test_words_without_a_slot_score_like_others(spark, docs, monkeypatch):
    scores = lambda: {r["doc_id"]: r["score"] for r in perplexity.score_texts(docs.select("doc_id", "text"), docs.select("text")).collect()}
    monkeypatch.setattr(perplexity, "FREQUENT", 32)
    expected = scores()
    held = perplexity.frequent_words

    def without_slots(counts):
        lexicon = held(counts)
        lexicon.word[lexicon.place < 0] = 0
        return lexicon

    monkeypatch.setattr(perplexity, "frequent_words", without_slots)
    assert scores() == pytest.approx(expected)


def test_training_texts_are_read_twice_however_many_passes(spark, docs):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = docs.select("text").mapInArrow(count, "text string")
    assert perplexity.score_texts(docs.select("doc_id", "text"), texts).count() == docs.count()
    assert read.value == 2 * docs.count()


def test_looked_up_words_count_like_those_of_the_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(perplexity, "FREQUENT", 32)
    texts = docs.select("text")
    lexicon = perplexity.frequent_words(perplexity.count_words(texts))
    lexicon.word[(lexicon.place < 0) & (np.arange(len(lexicon.word)) % 2 > 0)] = 0
    found = perplexity.looked_up(texts, lexicon, perplexity.saved)
    assert found.where(F.size("rare") > 0).count()
    pairs, near = perplexity.neighbour_counts(texts, lexicon)
    for expected, counted in zip((pairs, near), perplexity.neighbour_counts(found, lexicon), strict=True):
        assert (expected == counted).all()
    expected, counted = (set(map(tuple, perplexity.remaining_words(t, lexicon, pairs).collect())) for t in (texts, found))
    assert expected == counted


def test_remainder_is_of_the_id_written_as_text(spark):
    found = spark.range(20).select("id", languages.remainder(F.col("id"), 7).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 7 for r in found)
