from collections import defaultdict
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tallystar.llm.postings import MAX_HOT_KEYS, find_shared_keys
from tallystar.llm.weighted_minhash import shingle_hashes
from tallystar.operators.frames import literal_frame
from tests.llm.corpus import make_words


@pytest.mark.parametrize(
    ("expected_postings", "most_hot"),
    [(1, MAX_HOT_KEYS), (10**9, MAX_HOT_KEYS), (1, 2)],
    ids=[
        "hot keys are split",
        "no key is found hot",
        "more keys are hot than are broadcast",
    ],
)
def test_shared_keys_match_brute_force(spark, monkeypatch, expected_postings, most_hot):
    broadcast_spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    monkeypatch.setattr("tallystar.llm.postings.MAX_HOT_KEYS", most_hot)
    extract_keys = partial(shingle_hashes, width=1)
    rows = [
        (i % 7 - 3, i, " ".join(["everywhere", *make_words(i, 12)] * 2))
        for i in range(300)
    ]
    rows += [rows[0]] * 50 + [(0, 1000, "alone " * 40), (0, 1001, "")]
    inverted_index = defaultdict(set)
    for major, minor, text in rows:
        for key in extract_keys(pa.array([text]))[0].tolist():
            inverted_index[key].add((major, minor))
    expected = [
        (*posting, key, len(postings), posting == min(postings))
        for key, postings in inverted_index.items()
        for posting in postings
    ]
    texts_df = literal_frame(spark, rows, "major bigint, minor bigint, text string")
    shared_keys_df = find_shared_keys(texts_df, extract_keys, expected_postings)
    assert sorted(map(tuple, shared_keys_df.collect())) == sorted(
        row for row in expected if row[3] > 1
    )
    assert len(broadcast_spy.call_args.args[0]) <= most_hot
