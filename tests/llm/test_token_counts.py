"""The token histogram against counting each text."""

import os

import pytest

from tidyseries.llm.token_counts import quantile, token_histogram

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no byte_bpe_50k.tiktoken")
def test_histogram_answers_every_limit(spark):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    other.encode_special_tokens = True
    texts = ["", None, "one", "two words", "été <|endoftext|> 12345", "a  b\n\nc" * 50, "one", "a" + " " * 2_000_000 + "b"] + ["x " * n for n in range(40)]
    lengths = [len(other.encode(t or "", add_special_tokens=False)) for t in texts]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, tokens int").repartition(3)
    histogram = token_histogram(frame, VOCABULARY)
    rows = {r.tokens: r for r in histogram.collect()}
    assert sorted(rows) == sorted(set(lengths))
    for limit, r in rows.items():
        assert (r.documents, r.fitting) == (lengths.count(limit), sum(n <= limit for n in lengths))
        assert r.truncated_total == sum(min(n, limit) for n in lengths)
        assert r.fitting_tokens == sum(n for n in lengths if n <= limit)
    assert quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_histogram(frame.limit(0), VOCABULARY).count() == 0
