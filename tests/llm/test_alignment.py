"""Token alignment against a plain version that follows the definitions text by text."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from farebox.llm import alignment


def plainly(rows: list[tuple[int, str | None]], folder: str) -> list[tuple]:
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The printable stand-ins of byte-level vocabularies.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            found.append((doc_id, [], [], []))
            continue
        groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a == at_b and groups[-1][0]:
                groups.append(([], []))
            if at_a <= at_b and i < len(a):
                groups[-1][0].append(a[i])
                at_a, i = at_a + len(a_bytes[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                at_b, j = at_b + len(b_bytes[j]), j + 1
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        found.append((doc_id, groups, (a, b), links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = []
    for doc_id, groups, tokens, links in found:
        text = ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)
        best = sum(counts[x] == most[x[0]] for x in links)
        sizes = (len(tokens[0]), len(tokens[1])) if tokens else (0, 0)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        out.append((doc_id, *sizes, len(groups), len(links), best, sum(counts[x] for x in links), digest))
    return sorted(out, key=str)


def test_alignment_follows_its_definition(spark, sf001):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.limit(60).collect()]
    odd = [
        None, "", " ", "   a  b\t c \n\n d", "<|endoftext|> x <s> <0x41> </s>", "▁ changed", "a  b 　 c", "日本語のテキスト 🙂🙂 é́", "x" * 5000,
        "ab " * 3000 + "　 　", "word\x00 's 't n't I'm", " " * 3000 + "x", "same text", "same text", "▁ " * 900,
    ]
    rows += [(10_000 + i // 2, text) for i, text in enumerate(odd)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, pairs string").repartition(3)
    expected = plainly(rows, folder)
    # Once with all texts short and all pairs known, and once with many ranges and few pairs.
    for size, known in ((1 << 16, 1 << 20), (700, 50)):
        found = alignment.align_documents(table, *files, size=size, known_pairs=known)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert alignment.align_documents(table.limit(0), *files).count() == 0
