"""The bitmap of keys: none is missed, and few others pass."""

import numpy as np

from tidyseries.llm.key_filter import key_bitmap, may_contain


def test_all_keys_and_few_others_pass(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 60_000)
    frame = spark.createDataFrame([(int(k),) for k in keys[:10_000]] + [(None,)], "key long")
    for options, most in (({}, 0.1), ({"bits_a_key": 64, "places": 6}, 0.0001)):
        bitmap = key_bitmap(frame, **options)
        found = may_contain(bitmap, keys, options.get("places", 1))
        assert found[:10_000].all() and found[10_000:].mean() <= most
