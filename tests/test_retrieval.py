"""Long-history search: a history is kept once for all samples of a user, however they are dealt out."""

import numpy as np
import pytest
from clickframe.plans import longhist

SEARCHES = [longhist.retrieve_dot, longhist.retrieve_hamming, longhist.pool_collisions, longhist.attend_topk,
            longhist.retrieve_multi, longhist.long_sequence_features]


@pytest.mark.parametrize("fn", SEARCHES, ids=[f.__name__ for f in SEARCHES])
def test_histories_are_not_repeated_for_each_sample(spark, small, fn):
    assert "posexplode" not in fn(spark, small)._jdf.queryExecution().optimizedPlan().toString()
