"""As-of scoring, intervals, calibration and early stopping, against plain versions."""

import random

import numpy as np
import oracle
import pytest

from compwatch.config import FEATURES
from compwatch.operators import tree_scoring as S
from compwatch.plans import scoring_queries
from compwatch.sources.tables import read_table


def test_requests_are_scored_with_the_live_model(spark, tiny):
    rows = scoring_queries.score_with_live_model(spark, tiny)
    created = {row.model_id: row.created_at for row in read_table(spark, tiny, "models").collect()}
    got = rows.collect()
    assert len(got) == read_table(spark, tiny, "score_requests").count()
    for row in got:
        known = [(at, model) for model, at in created.items() if at <= row.requested_at]
        assert row.live_model_id == (max(known)[1] if known else None) and (row.probability is None) == (not known)


def chain(levels, end):
    """A tree of ``levels`` levels, one value each; the last split goes on to node ``end``."""
    split = lambda i: S.Node("pressure", float(i), 1000 + i, i + 1 if i + 1 < levels else end, True, None)
    nodes = {i: split(i) for i in range(levels)}
    return S.TreeModel(1, 0.0, 0.5, FEATURES, {0: nodes | {1000 + i: S.Node(None, None, None, None, None, float(i)) for i in range(levels + 1)}})


def test_deep_trees_score_and_cyclic_ones_fail(spark):
    rows = spark.createDataFrame([(float(i), None, None) for i in range(70)], "pressure double, temperature double, motor_current double")
    scored = S.score(rows, chain(70, 1070)).collect()
    assert [row.margin for row in scored] == [row.pressure for row in scored]
    with pytest.raises(ValueError, match="cyclic"):
        S.score(rows, chain(70, 0))
