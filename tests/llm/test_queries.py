"""What the corpus queries return, column by column, against plain Python on small tables made up for the test."""

import base64
import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.test_private_data import PLAIN, plain
from tidyseries.llm import queries

needs_vocabularies = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(drawn):
    words = ["Alpha", "beta", "été", "ÉTÉ", "12", "a-b", "x\ty", "z\u00a0z", "<|endoftext|>", "mail me@example.org", "at 10.0.0.1", "+49 (0) 555 010-99",
             "4111 1111 1111 1111", "日本", "🙂", "\n", "  "]
    texts = [" ".join(drawn.choices(words, k=drawn.randrange(1, 70))) for _ in range(120)]
    texts += [t + " end" for t in texts[:20]] + ["START " + t for t in texts[10:30]] + texts[:5]
    return texts + [None, "", " ", "one", "One two three", "one two three", "\x00 a", "w " * 5000, "\u2581 under"]


@pytest.fixture(scope="module")
def folder():
    """A folder of small tables with nulls, empty and long texts, copies and ties."""
    drawn, path = random.Random(11), tempfile.mkdtemp(prefix="tidyseries-test-")
    texts = made_up_texts(drawn)
    urls = ["http://a.Example.NET/en/x", "http://example.net/de", "https://www.example.com/de/?q", "http://example.com", "ftp://x.org/fr/a#b", "http://x.org/f",
            "http://notexample.com/de/", "no host", "", None, "http://net/", "http://a.net?x://b", "HTTP://A.B/casino/x", "http://example.com/de"]
    pages = [None, "", "", "<p>é</p>", "<p>é</p>", "x" * 100_000, *[f"<p>{drawn.randrange(5)}</p>" for _ in range(30)]]
    vectors = [[drawn.randrange(-3, 4) / 4 for _ in range(8)] for _ in range(90)] + [None, [math.nan] * 8, [math.inf, *[0.0] * 7], [None, *[1.0] * 7], [1.0] * 8, [1.0] * 8]
    tables = {
        "documents": {"doc_id": pa.array(range(len(texts))), "text": pa.array(texts, pa.string()), "extra": pa.array([1] * len(texts))},
        "pages": {"page_id": pa.array(range(len(pages))), "url": pa.array([urls[i % len(urls)] for i in range(len(pages))]), "html": pa.array(pages)},
        "embeddings": {"vec_id": pa.array(range(len(vectors))), "embedding": pa.array(vectors, pa.list_(pa.float32()))},
        "benchmark": {"item_id": pa.array([1, 2, 3]), "text": pa.array(["alpha beta alpha", None, "12 日本 end"])},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), os.path.join(path, f"{name}.parquet"))
    return path


def rows_of(path, name, *columns):
    table = pq.read_table(os.path.join(path, f"{name}.parquet"), columns=list(columns))
    return list(zip(*[table.column(c).to_pylist() for c in columns]))


def returned(query, *columns):
    return sorted(tuple(r) for r in query.select(*columns).collect())


def nearest(path):
    vectors = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in rows_of(path, "embeddings", "vec_id", "embedding")
               if v is not None and None not in v and np.isfinite(v).all()}
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(best, 1))


def test_nearest_vectors(spark, folder):
    assert returned(queries.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(nearest(folder))


def host_verdicts(path):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for page, url in rows_of(path, "pages", "page_id", "url"):
        found = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url or "")
        host, way = (found[1].translate(LOWER), found[2]) if found else ("", "")
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and way.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        yield page, host, way, rule or "", rules.get(rule, "")


def test_url_verdicts(spark, folder):
    found = queries.url_verdicts(spark, folder).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict if r.rule else "") for r in found) == sorted(host_verdicts(folder))
    assert all(r.verdict == ("block" if r.pattern else "allow") for r in found if not r.rule)


def near_duplicates(path):
    sets = {}
    for doc, text in rows_of(path, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {doc: doc for doc in sets}
    holders = defaultdict(list)
    for doc, own in sorted(sets.items()):
        for shingle in own:
            holders[shingle].append(doc)
    shared = Counter(pair for docs in holders.values() for pair in combinations(docs, 2))
    for (a, b), both in shared.items():
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    return [(doc, len(own), group[doc]) for doc, own in sets.items()]


def test_near_duplicates(spark, folder):
    assert returned(queries.near_duplicates(spark, folder), "doc_id", "n_shingles", "component_id") == sorted(near_duplicates(folder))


def archived(path):
    pages = [(page, (html or "").encode()) for page, html in rows_of(path, "pages", "page_id", "html")]
    last = {payload: page for page, payload in sorted(pages)}
    for page, payload in pages:
        first = last[payload] == page
        yield (page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if first else "revisit", -1 if first else last[payload])


def test_archived_pages(spark, folder):
    found = queries.archived_pages(spark, folder).fillna(-1, ["refers_to"])
    assert returned(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(archived(folder))


def personal(path):
    for doc, text in rows_of(path, "documents", "doc_id", "text"):
        spans = list(plain(text or ""))
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        yield doc, *[sum(s[0] == kind for s in spans) for kind in PLAIN], hashlib.sha256(listed.encode()).hexdigest()


def test_personal_data(spark, folder):
    found = queries.personal_data(spark, folder)
    assert returned(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(personal(folder))
    for row in found.collect():
        of_form = [s for s in row.spans.split(",") if s.split(":")[0] in PLAIN]
        assert hashlib.sha256(",".join(of_form).encode()).hexdigest() == row.base_sha256


def check_shards(path, found):
    texts = {doc: (text or "").encode() for doc, text in rows_of(path, "documents", "doc_id", "text")}
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(doc, len(t) + 16, zlib.crc32(t)) for doc, t in texts.items()}
    assert len(found) == len(texts) and all((r.law, r.grown_shard) == ("bytes", None) and 0 <= r.shard < 40 for r in found)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # A shard is off its share by less than the document at each of its two cuts.
    assert max(sizes.values()) - sum(sizes.values()) / 40 <= max(r.size for r in found)


def test_document_shards(spark, folder):
    check_shards(folder, queries.document_shards(spark, folder).collect())


def aligned(path):
    import sentencepiece
    from tokenizers import Tokenizer

    alphabet = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in alphabet} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in alphabet)}
    first = Tokenizer.from_file(queries.vocabulary_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary_file("piece_bpe_32k.model"))
    bytes_a = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    bytes_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("\u2581", " ").encode()
    documents = {}
    for doc, text in rows_of(path, "documents", "doc_id", "text"):
        whole = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        groups, cuts = [], []
        for ids, size in ((a, bytes_a), (b, bytes_b)):
            cuts.append(np.cumsum([len(size(i)) for i in ids]).tolist())
        if text and b"".join(map(bytes_a, a)) == whole == b"".join(map(bytes_b, b)):
            begin_a = begin_b = 0
            for end in sorted(set(cuts[0]) & set(cuts[1])):
                end_a, end_b = cuts[0].index(end) + 1, cuts[1].index(end) + 1
                groups.append((a[begin_a:end_a], b[begin_b:end_b]))
                begin_a, begin_b = end_a, end_b
        documents[doc] = groups
    links = {doc: [(x, y) for a, b in groups for x in a for y in b] for doc, groups in documents.items()}
    holding = Counter(pair for own in links.values() for pair in set(own))
    highest = Counter()
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    for doc, groups in documents.items():
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links[doc]),
               sum(holding[p] == highest[p[0]] for p in links[doc]), sum(holding[p] for p in links[doc]),
               hashlib.sha256(listed.encode()).hexdigest() if groups else "")


@needs_vocabularies
def test_aligned_tokens(spark, folder):
    found = queries.aligned_tokens(spark, folder)
    assert returned(found, "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256") == sorted(aligned(folder))


def check_packing(path, found):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(queries.vocabulary_file("byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    pieces = []
    for doc, text in rows_of(path, "documents", "doc_id", "text"):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % 2048 + 1
        starts = [0, *range(first, len(ids), 2048)]
        pieces += [(doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(pieces)
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and len(filled) <= sum(filled.values()) / 2048 * 1.02 + 1


@needs_vocabularies
def test_packed_sequences(spark, folder):
    check_packing(folder, queries.packed_sequences(spark, folder).collect())


def resampled(path):
    words = lambda text: [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))]
    buckets = {doc: [zlib.crc32(w) % 10000 for w in words(text)] for doc, text in rows_of(path, "documents", "doc_id", "text")}
    source = Counter(b for own in buckets.values() for b in own)
    target = Counter(zlib.crc32(w) % 10000 for (text,) in rows_of(path, "benchmark", "text") for w in words(text))
    all_s, all_t = source.total(), target.total()
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (all_s + 10000) / ((s + 1) * (all_t + 10000)))) for b, s in source.items()}
    rows = []
    for doc, own in buckets.items():
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    ranked = sorted((-score, doc) for doc, n, _, score in rows if n >= 20)
    rank = {doc: place for place, (_, doc) in enumerate(ranked[:len(ranked) // 10], 1)}
    return [(*row, rank.get(row[0], -1)) for row in rows]


def test_target_resampling(spark, folder):
    found = queries.target_resampling(spark, folder).fillna(-1, ["rank"])
    assert returned(found, "doc_id", "n_features", "weight", "score", "rank") == sorted(resampled(folder))
