"""Finds personal data, and the terms that give it away, and cleans the text of both.

Email and IP addresses, payment cards and phone numbers are found by form.
The corpus then tells which other terms reveal one of these entities: for a term
t that stands in a document with an entity e, the disclosure is the share of e's information that t gives,

    PMI(t; e) / IC(e) = 1 - log p(e | t) / log p(e)

over documents.  Terms beyond one threshold are replaced by what kind of word
they are, terms beyond a higher one are removed, wherever they stand.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.llm.key_filter import key_bitmap, may_contain
from tidyseries.llm.quality import LETTER
from tidyseries.llm.word_hashes import hash_runs, text_bytes
from tidyseries.session import WorkTables

KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = 0.8, 0.95
#: Different texts in which a term must meet an entity; copies of a text count once.
LEAST_TEXTS = 3
#: Terms and entities in more than one of so many documents are common; their exact counts go to every task.
#: With COMMON_ENTITY ** GENERALISE above COMMON_TERM no common term can reveal an entity that is not common.
COMMON_TERM, COMMON_ENTITY = 5000, 45_000
#: Revealing terms that a task holds at a time, in 16 MB.
BLOCK = 1_000_000
ROWS = 1000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin within a run of digits, and the look-behind spares trying.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: The same runs that LETTER marks in UTF-8.
TERM = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(d) for d in DIGIT.findall(found)]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(DIGIT.findall(found)) <= 15


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind and then start; matches that fail their check are dropped."""
    spans = [("email", *span) for span in _emails(text)]
    if DIGIT.search(text):
        for kind, pattern, holds in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


def _hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, in any case, and the number of the first of each row."""
    data, rows = text_bytes(column)
    hashes, starts = hash_runs(data, rows, LETTER[data])
    return hashes.view(np.int64), np.searchsorted(starts, rows)


def _entities(text: str | None) -> list[int]:
    """Hashes of the entities of a text, each once."""
    text, found = text or "", set()
    for kind, start, end in personal_spans(text):
        value = text[start:end].lower() if kind in ("email", "ip") else "".join(DIGIT.findall(text[start:end]))
        found.add(_hash(f"{kind}:{value}"))
    return sorted(found)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(own) for own in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.zeros(0, np.int64)]).astype(np.int64)))


def _parts(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _holders(batches):
    """Documents that hold entities: these, the distinct terms, and a hash that texts with the same terms in the same order share."""
    for part in _parts(batches):
        found = [_entities(text) for text in part.column("text").to_pylist()]
        rows = [row for row, own in enumerate(found) if own]
        hashes, at = term_hashes(part.column("text").take(pa.array(rows, pa.int64())))
        terms = [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
        texts = [int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "big", signed=True) for own in terms]
        yield pa.RecordBatch.from_arrays([_lists([found[row] for row in rows]), pa.array(texts, pa.int64()), _lists(list(map(np.unique, terms)))],
                                         names=["entities", "text", "terms"])


def _term_counts(batches):
    """How many documents of a part hold each term."""
    for part in _parts(batches):
        terms, at = term_hashes(part.column("text"))
        row = np.repeat(np.arange(part.num_rows), np.diff(at))
        order = np.lexsort((row, terms))
        row, terms = row[order], terms[order]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (terms[1:] != terms[:-1])
        found, counts = np.unique(terms[first], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int64))], names=["term", "documents"])


def _counts(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A small table of keys and counts, sorted by key."""
    found = table.toArrow()
    keys, counts = (found.column(i).to_numpy() for i in range(2))
    order = np.argsort(keys)
    return keys[order], counts[order]


def _looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The count of each key, 0 for those that the table lacks."""
    known, counts = table
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0)


def _meetings(shared):
    """A row for each entity of a document and each of its terms that is rare enough to reveal it."""
    def find(batches):
        live, some, entity_limits, term_counts = shared.value
        for part in _parts(batches):
            columns = [], [], []
            for row in range(part.num_rows):
                found = part.column("entities")[row].values.to_numpy()
                found = found[may_contain(live, found)]
                if len(found):
                    held = part.column("terms")[row].values.to_numpy()
                    held = held[may_contain(some, held)]
                    documents = _looked_up(term_counts, held)
                    for entity, limit in zip(found.tolist(), _looked_up(entity_limits, found).tolist()):
                        near = held[documents <= limit]
                        for column, values in zip(columns, (np.full(len(near), entity), np.full(len(near), part.column("text")[row].as_py()), near)):
                            column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*c, np.zeros(0, np.int64)])) for c in columns],
                                             names=["entity", "text", "term"])
    return find


def revealing_terms(documents: DataFrame, tables: WorkTables) -> DataFrame:
    """``(term, disclosure)``: the hashes of all terms that reveal an entity, and how much of it."""
    share = documents.sparkSession.sparkContext.broadcast
    total = max(2, documents.count())
    holders = tables.store(documents.mapInArrow(_holders, "entities array<long>, text long, terms array<long>"), "holders")
    # An entity with n documents is revealed only by terms with at most n * (n / total) ** (GENERALISE - 1) documents.
    limit = F.floor(F.col("documents") * F.pow(F.col("documents") / total, F.lit(GENERALISE - 1)) * (1 + 1e-9))
    known = tables.store(holders.select(F.explode("entities").alias("entity"), "text")
                         .groupBy("entity", "text").agg(F.count("*").alias("copies"))
                         .groupBy("entity").agg(F.sum("copies").alias("documents"), F.count("*").alias("texts"))
                         .where(F.col("texts") >= LEAST_TEXTS).select("entity", "documents", limit.alias("most")), "entities")
    spread = tables.store(documents.mapInArrow(_term_counts, "term long, documents long")
                          .groupBy("term").agg(F.sum("documents").alias("with_term"))
                          .where(F.col("with_term") >= LEAST_TEXTS), "spread")
    # Entities outside the first table are too rare for any term of the second.
    shared = share((key_bitmap(known.select("entity")), key_bitmap(spread.select("term")),
                    _counts(known.where(F.col("documents") * COMMON_ENTITY >= total).select("entity", "most")),
                    _counts(spread.where(F.col("with_term") * COMMON_TERM > total))))
    pairs = (holders.mapInArrow(_meetings(shared), "entity long, text long, term long")
             .groupBy("term", "entity", "text").agg(F.count("*").alias("copies"))
             .groupBy("term", "entity").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
             .where(F.col("texts") >= LEAST_TEXTS))
    disclosure = 1 - F.log(F.col("together") / F.col("with_term")) / F.log(F.least(F.col("documents") / total, F.lit(1 - 1e-9)))
    return tables.store(pairs.join(spread, "term").join(known, "entity").groupBy("term")
                        .agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE), "terms")


def _term_blocks(terms: DataFrame, block: int):
    """Tables of about ``block`` terms each, sorted by hash, that say which terms to remove."""
    blocks = -(-terms.count() // block)
    for number in range(blocks):
        found = (terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == number)
                 .select("term", (F.col("disclosure") >= REMOVE).cast("long").alias("removed")))
        if len((own := _counts(found))[0]):
            yield own


def _marker(block, name: str):
    """Adds a column with the terms of the block that each document holds, and one that says which to remove."""
    def mark(batches):
        known, removed = block.value
        for part in _parts(batches):
            terms, at = term_hashes(part.column("text"))
            place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            held = known[place] == terms
            ends = np.concatenate([[0], np.cumsum(held)])[at].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *[pa.ListArray.from_arrays(pa.array(ends), pa.array(values[held])) for values in (terms, removed[place])]],
                names=[*part.schema.names, f"terms{name}", f"removed{name}"])
    return mark


def _general(term: str) -> str:
    """What is left of a generalised term: its form."""
    return "[number]" if term.isdigit() else "[name]" if term[0].isupper() else "[word]"


def _cleaned(text: str, terms: dict[int, bool]) -> tuple[str, list[dict]]:
    spans = personal_spans(text)
    put = [(start, end, f"[{kind}]") for kind, start, end in spans]
    if terms:
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end in spans:
            taken[start:end] = True
        hashes, _ = term_hashes(pa.array([text]))
        for match, value in zip(TERM.finditer(text), hashes.tolist()):
            if value in terms and not taken[match.start():match.end()].any():
                spans.append(("term", *match.span()))
                put.append((*match.span(), "" if terms[value] else _general(match[0])))
    out, done = [], 0
    for start, end, new in sorted(put):
        if start >= done:
            out += text[done:start], new
        done = max(done, end)
    return "".join(out) + text[done:], [dict(zip(("kind", "start", "end"), span)) for span in spans]


def _cleaner(batches):
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for part in _parts(batches):
        held = [part.column(i).to_pylist() for i in range(2, part.num_columns)]
        rows = []
        for row, text in enumerate(part.column("text")):
            terms = {term: bool(gone) for own, removed in zip(held[::2], held[1::2]) for term, gone in zip(own[row], removed[row])}
            rows.append(_cleaned(text.as_py() or "", terms))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([r[0] for r in rows], pa.string()),
                                          pa.array([r[1] for r in rows], pa.list_(kind))],
                                         names=["doc_id", "clean_text", "spans"])


def sanitise(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(doc_id, clean_text, spans)`` for every row of ``documents (doc_id, text, ...)``.

    ``spans`` lists kind, start and end (code points, end exclusive) of all that
    was replaced: email, ip, card, phone and then term, each by start.  Null texts
    are empty.  Every row is cleaned by its own text, whatever its doc_id.

    Tasks get the revealing terms in tables of about ``block`` terms, one after
    the other, so that the texts stay where they are read.  The result is not
    stored; store it if it is used more than once.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    share = docs.sparkSession.sparkContext.broadcast
    with WorkTables(docs.sparkSession, "private-data") as tables:
        blocks = [share(own) for own in _term_blocks(revealing_terms(docs, tables), block)]
    schema = "doc_id long, text string"
    for number, own in enumerate(blocks):
        schema += f", terms{number} array<long>, removed{number} array<long>"
        docs = docs.mapInArrow(_marker(own, str(number)), schema)
    return docs.mapInArrow(_cleaner, "doc_id long, clean_text string, spans array<struct<kind:string,start:long,end:long>>")
