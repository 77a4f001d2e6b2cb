"""Token ids and lengths of texts that strain the tokenizer."""

import numpy as np
import tiktoken

from dimforge.llm import byte_pairs
from dimforge.llm.lengths import token_lengths, totals_by_limit


def test_lengths_and_ids_equal_the_library_also_for_long_white_space(spark):
    model = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})
    texts = ["It's 12 o'clock", "", None, "  \n\n x", "é" * 3000, " " * 20_000 + "x", "a b a b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = [model.encode_ordinary(t or "") for t in texts]
    assert sorted(r.n_tokens for r in token_lengths(df).collect()) == sorted(map(len, want))
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in byte_pairs.encode(df).collect()} == dict(enumerate(want))
    assert totals_by_limit(token_lengths(df.where("false"))).count() == 0

    blank = spark.createDataFrame([(1, " " * 1_200_000)], "doc_id long, text string")
    ids = byte_pairs.encode(blank)
    assert bytes(byte_pairs.decode(ids).first().decoded) == b" " * 1_200_000
    assert token_lengths(blank).first().n_tokens * 4 == len(ids.first().token_ids)
