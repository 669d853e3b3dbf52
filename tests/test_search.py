import inspect
import math

import numpy as np
import pytest
from shelfcast.models.space import INTEGER, SEARCH_SPACE
from shelfcast.plans import searches


def assert_in_space(params: dict, space=SEARCH_SPACE) -> None:
    for name, low, high, prior in space:
        assert low <= params[name] <= high
        assert prior != INTEGER or params[name] % 1 == 0


def test_every_search_gets_proposal_within_search_space(spark, odd_dir):
    proposals = sorted(searches.propose_next_trial(spark, odd_dir).collect())
    next_trials = [(row.search_id, row.trial, row.evidence) for row in proposals]
    assert next_trials == [(2, 70, 66), (3, 1, 0), (4, 6, 1), (5, 8, 7), (9, 18, 3)]
    for row in proposals:
        assert_in_space(row.asDict())
