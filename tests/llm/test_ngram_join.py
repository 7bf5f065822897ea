"""The n-gram join against all pairs, on small texts made up for the test."""

import random
import re

from tidyseries.llm.ngram_join import near_duplicate_groups


def expected(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


def found(spark, rows, more=""):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for name in more.split():
        frame = frame.selectExpr("*", f"1 as {name}")
    out = near_duplicate_groups(frame.repartition(3)).collect()
    assert len(out) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in out}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "w%d" % rng.randrange(400)
    license_line = " ".join(word() for _ in range(60))
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "Two words"), (904, "two words"), (905, "two  WORDS"),
            (906, license_line), (907, license_line + " " + word())]
    for base in range(12):
        words = [word() for _ in range(rng.choice([6, 30, 80, 300]))]
        for copy in range(12):
            own = list(words)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = word()
            if copy % 4 == 3:
                own += license_line.split()
            rows.append((base * 20 + copy, " ".join(own)))
    # A chain: each text drops one more word, so that only neighbours link.
    chain = [word() for _ in range(80)]
    rows += [(1000 + (7 * i) % 40, " ".join(chain[i:i + 40])) for i in range(40)]
    rng.shuffle(rows)
    want = expected(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 20
    assert found(spark, rows) == want


def test_clashing_columns_and_empty_tables(spark):
    rows = [(2, "a b c d e f g"), (1, "a b c d e f g"), (3, "x")]
    assert found(spark, rows, "shingle component n doc") == {1: (3, 1), 2: (3, 1), 3: (1, 3)}
    assert found(spark, []) == {}


def test_texts_under_one_id_keep_their_links(spark):
    text = lambda name, more="": " ".join(f"{name}{i}" for i in range(40)) + more
    rows = [(5, text("a")), (5, text("b")), (7, text("a", " z")), (9, text("b", " z")), (11, text("c")), (3, text("d")), (12, text("d"))]
    assert found(spark, rows) == {5: (36, 5), 7: (37, 5), 9: (37, 5), 11: (36, 11), 3: (36, 3), 12: (36, 3)}
