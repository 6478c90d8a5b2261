from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import collect_multiset, documents
from webstrata.llm.key_counts import MAX_COUNT, map_with_counts
from webstrata.sources.workspace import stage


def test_each_block_receives_global_key_counts(spark):
    keys_by_doc = [
        [7] * 200 + [(n % 30) << 33, (n + 100) << 32 | n] for n in range(300)
    ]
    docs = documents(
        spark,
        [
            (doc_id, " ".join(map(str, doc_keys)))
            for doc_id, doc_keys in enumerate(keys_by_doc)
        ],
    )

    def parse_keys(texts):
        return np.array(" ".join(texts.to_pylist()).split(), np.uint64)

    def mix_key_bits(keys):
        return keys + (keys >> np.uint64(32)) * np.uint64(1000)

    def process_block(block, lookup_counts):
        unique_keys = np.unique(parse_keys(block["text"]))
        return pa.table(
            {
                "key": unique_keys.astype(np.int64),
                "n": lookup_counts(mix_key_bits(unique_keys)).astype(np.int64),
            }
        )

    counts_df = map_with_counts(
        docs,
        lambda texts: mix_key_bits(parse_keys(texts)),
        process_block,
        "key long, n long",
        stage,
        2_000,
    )
    assert set(collect_multiset(counts_df, "key", "n")) == {
        (key, min(n, MAX_COUNT)) for key, n in Counter(sum(keys_by_doc, [])).items()
    }
