"""Personal data by plain regular expressions, and revealing terms; all data are made up for the test."""

import random
import re

from tidyseries.llm.private_data import personal_spans, sanitise

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_spans_equal_those_of_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "@x", ".", "-", "_", "%", "+", " ", "é", "1", "22", "255", "0300", "4111111111111111", "+1 (555) 010-9999",
             "a@b.c", "1.2.3.4", "4111-1111 1111-1111", "\n", "(", "@@", ".7"]
    seen = set()
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        spans = personal_spans(text)
        assert spans == list(plain(text)), text
        seen.update(kind for kind, *_ in spans)
    assert seen == set(PLAIN)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "1." * 500_000, "+1" * 500_000):
        personal_spans(text)


def test_terms_that_give_an_entity_away_go(spark):
    rng = random.Random(1)
    word = lambda: "w%d" % rng.randrange(500)
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, filler(60), 1) for i in range(400)]
    rows += [(1000 + i, f"{filler(20)} Quillon wrote from quil@mail.example on {filler(20)}", 1) for i in range(8)]
    rows += [(2000, "Call Quillon.", 1), (2001, None, 1), (2002, "", 1), (None, "quil@mail.example Quillon", 1)]
    # Copies of one text are one witness, so its rare words stay.
    rows += [(3000 + i, "Zorbly said: ask +1 555 010 9999 today", 1) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms int").repartition(3)
    out = {r.doc_id: r for r in sanitise(docs).collect()}
    assert len(out) == len(rows)
    assert out[2000].clean_text == "Call ." and [tuple(s) for s in out[2000].spans] == [("term", 5, 12)]
    assert "Quillon" not in out[1003].clean_text and "[email]" in out[1003].clean_text
    assert out[3004].clean_text == "Zorbly said: ask [phone] today"
    assert out[5].clean_text == rows[5][1] and (out[2001].clean_text, out[2001].spans) == ("", [])
    assert out[None].clean_text == "[email] "
    in_blocks = sanitise(docs, block=8).collect()
    assert sorted((r.doc_id or 0, r.clean_text, r.spans) for r in in_blocks) == sorted((i or 0, r.clean_text, r.spans) for i, r in out.items())
    assert sanitise(docs.limit(0)).count() == 0


def test_terms_far_from_an_entity_are_found(spark):
    # Letters made up for the test: the name stands at the top, the address always in the same signature.
    rng = random.Random(4)
    filler = lambda n: " ".join("w%d" % rng.randrange(300) for _ in range(n))
    sign = "with kind regards from all of us here at the old office"
    rows = [(i, f"{filler(60)} {sign}") for i in range(400)]
    rows += [(1000 + i, f"Quillon {filler(60)} {sign} quil@mail.example") for i in range(8)] + [(2000, "Call Quillon.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = {r.doc_id: r.clean_text for r in sanitise(docs).collect()}
    assert out[2000] == "Call ." and out[1003] == rows[403][1].replace("Quillon", "").replace("quil@mail.example", "[email]")
    assert out[5] == rows[5][1]
