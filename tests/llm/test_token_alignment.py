"""Alignment of two vocabularies against plain Python over the tokenizers' own files."""

import os
import random
from collections import Counter, defaultdict

import pytest

from tidyseries.llm.token_alignment import align_tokens, pair_counts, score_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")

pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")


def letters() -> dict[str, int]:
    """The sign that stands for each byte in byte-level vocabularies: itself if it prints, else the next free one from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, byte = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=MODEL), letters()
    first.encode_special_tokens = True
    groups = []
    for text in texts:
        found = []
        if text:
            a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
                 for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = []
                for side in (a, b):
                    at, own = 0, {}
                    for i, token in side:
                        at += len(token)
                        own[at] = i
                    ends.append(own)
                cut = 0
                for shared in sorted(ends[0].keys() & ends[1].keys()):
                    found.append([[i for at, i in own.items() if cut < at <= shared] for own in ends])
                    cut = shared
        groups.append(found)
    links = [Counter((i, j) for a, b in found for i in a for j in b) for found in groups]
    documents = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    rows = [(doc, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), own.total(),
             ";".join("|".join(",".join(map(str, side)) for side in group) for group in found),
             sum(n for pair, n in own.items() if documents[pair] == highest[pair[0]]), sum(n * documents[pair] for pair, n in own.items()))
            for doc, (found, own) in enumerate(zip(groups, links))]
    return rows, documents


@pytest.mark.parametrize("frequent", [0, 300, 10**6])
def test_groups_and_counts(spark, frequent):
    drawn = random.Random(2)
    words = ["word", "été", "naïve", "日本語", "antidisestablishment", "zxqvk", "1234567", "<|endoftext|>", "</s>", "😀", "ﬁ", "  ", "\n", "aaaaaaa", "it's"]
    texts = [drawn.choice([" ", "", "-"]).join(drawn.choices(words, k=drawn.randrange(1, 30))) for _ in range(300)]
    texts += [None, "", " ", "a▁b", "\x00", "ab" * 1000, texts[0], texts[0]]
    rows, documents = expected(texts)
    assert sum(not row[1] for row in rows) < 20 and not rows[303][1]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, links string")
    aligned = align_tokens(frame.repartition(5), VOCABULARY, MODEL)
    scored = score_links(aligned, frequent)
    assert scored.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, scored.collect())) == rows
    if not frequent:
        assert {(r.a, r.b): r.documents for r in pair_counts(aligned).collect()} == documents


def test_odd_tables(spark):
    frame = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in score_links(align_tokens(frame, VOCABULARY, MODEL)).collect()) == [
        (0, 2, 6), (0, 2, 6), (1, 1, 1), (1, 2, 6)]
    assert score_links(align_tokens(frame.limit(0), VOCABULARY, MODEL)).count() == 0
    assert score_links(align_tokens(frame.select("doc_id", "text").withColumn("text", frame.text.substr(1, 0)), VOCABULARY, MODEL)).count() == 4
