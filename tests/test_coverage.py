"""Best covered postings against a count of every pair, with all rows made up for the test."""

from __future__ import annotations

import random

from skillscope.operators.coverage import best_covered


def test_best_covered_postings_over_many_blocks(spark):
    rng = random.Random(5)
    held = {h: (f"role {h % 2}", rng.sample(range(12), rng.randint(1, 8))) for h in range(60)}
    jobs = [(f"role {j % 2}", j, rng.sample(range(15), rng.randint(1, 6))) for j in range(300)]
    want = set()
    for h, (role, skills) in held.items():
        scored = sorted((-len(set(skills) & set(named)), j, len(named)) for r, j, named in jobs if r == role and set(skills) & set(named))
        want |= {(h, rank, j, -less, n) for rank, (less, j, n) in enumerate(scored[:4], 1)}
    people = spark.createDataFrame([(h, *rest) for h, rest in held.items()], "holder long, role_key string, held array<int>")
    postings = spark.createDataFrame(jobs, "role_key string, job_id long, named array<int>")
    for sizes in ({}, {"holder_block": 7, "posting_block": 70}):
        got = best_covered(people, postings, 4, **sizes).select("holder", "rank", "job_id", "overlap", "n_named").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
