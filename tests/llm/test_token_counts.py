"""Counts from flat files against splitting the whole array at once."""

import os
import random

import numpy as np

from threadscope.llm.token_counts import token_counts


def expected(ids):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == 0:
            out.append((start, i + 1 - start))
            start = i + 1
    return out


def test_documents_run_over_blocks_and_files(spark, scratch_dir):
    rng = random.Random(3)
    for case, dense in enumerate((0.3, 0.02, 0.0)):
        folder = f"{scratch_dir}/{case}"
        os.makedirs(folder)
        ids = [0 if rng.random() < dense else rng.randrange(1, 60_000) for _ in range(2000)]
        cuts = sorted(rng.sample(range(2000), 9))
        for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, 2000])):
            name = f"part-{k:05d}.txt" if case else f"{'abcdefghijkl'[k]}-train.bin"
            np.array(ids[a:b], "<u2").tofile(f"{folder}/{name}")
        open(f"{folder}/part-00099.txt", "wb").close()
        got = token_counts(spark, folder, block_ids=64).collect()
        assert sorted((r.start, r.n_tokens) for r in got) == expected(ids)
