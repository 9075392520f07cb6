"""False-positive MinHash candidates are pruned before their set members are fetched."""

from __future__ import annotations

from random import Random

from basketry.operators import minhash
from basketry.sources.scratch import create_local_dataframe
from tests.comparing import to_multiset


def test_sets_sharing_only_frequent_items_are_not_candidates(spark, as_if_huge):
    rng = Random(1)
    sets = [[*range(8), *rng.sample(range(100, 100_000), 12)] for _ in range(200)]
    sets.append(sets[0][1:])
    df = create_local_dataframe(
        spark, list(enumerate(sets)), "id bigint, members array<bigint>"
    )
    assert to_multiset(minhash._generate_candidate_pairs(df, 0.5, 0.02)) == to_multiset(
        [(0, 200)]
    )
