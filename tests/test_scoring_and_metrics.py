"""Tree scoring against a brute-force walk, and metrics on hand-computed cases."""

import math

import pytest
from pyspark.sql import functions as F

from compwatch.operators import metrics as M
from compwatch.operators import tree_scoring as S

# A fixed two-tree model: go left when feature <= threshold; the sigmoid of
# the summed leaves is the probability.
NODES = [
    (1, 0, 0, "motor_current", 6.995, 1, 2, False, None),
    (1, 0, 1, "pressure", 7.95, 3, 4, True, None),
    (1, 0, 2, None, None, None, None, None, -2.0),
    (1, 0, 3, None, None, None, None, None, 2.0),
    (1, 0, 4, None, None, None, None, None, -1.5),
    (1, 1, 0, "temperature", 55.0005, 1, 2, False, None),
    (1, 1, 1, None, None, None, None, None, -0.25),
    (1, 1, 2, None, None, None, None, None, 3.0),
]
NODE_SCHEMA = ("model_id long, tree_id int, node_id int, feature string, threshold double, left_id int, "
               "right_id int, missing_left boolean, leaf double")
MODEL_SCHEMA = "model_id long, base_margin double, threshold double, features array<string>"


def _walk(nodes, row):
    total = 0.0
    trees = sorted({n[1] for n in nodes})
    for t in trees:
        by_id = {n[2]: n for n in nodes if n[1] == t}
        n = by_id[0]
        while n[3] is not None:
            x = row[n[3]]
            if x is None or (isinstance(x, float) and math.isnan(x)):
                nxt = n[5] if n[7] else n[6]
            else:
                nxt = n[5] if x <= n[4] else n[6]
            n = by_id[nxt]
        total += n[8]
    return total


def test_scoring_matches_brute_force(spark):
    models = spark.createDataFrame([(1, 0.25, 0.5, ["pressure", "temperature", "motor_current"])], MODEL_SCHEMA)
    nodes = spark.createDataFrame(NODES, NODE_SCHEMA)
    rows = [(1, 7.0, 60.0, 1.0), (2, 9.0, 50.0, 3.0), (3, None, 55.0005, 2.0), (4, float("nan"), 56.0, 7.0),
            (5, 7.95, None, 6.995), (6, float("inf"), float("-inf"), float("nan")), (7, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "reading_id long, pressure double, temperature double, motor_current double")
    model = S.load_model(models, nodes, 1)
    got = {r.reading_id: r for r in S.score(df, model, keep=["reading_id"]).collect()}
    for rid, p, t, m in rows:
        margin = 0.25 + _walk(NODES, {"pressure": p, "temperature": t, "motor_current": m})
        assert abs(got[rid].margin - margin) < 1e-12
        prob = 1 / (1 + math.exp(-margin))
        assert abs(got[rid].probability - prob) < 1e-12
        assert got[rid].prediction == (1 if prob > 0.5 else 0)


def test_routed_scoring_unknown_model(spark):
    models = spark.createDataFrame([(1, 0.0, 0.5, ["pressure", "temperature", "motor_current"])], MODEL_SCHEMA)
    nodes = spark.createDataFrame(NODES, NODE_SCHEMA)
    req = spark.createDataFrame([(1, 1, 7.0, 60.0, 1.0), (2, 9999, 7.0, 60.0, 1.0), (3, None, 1.0, 1.0, 1.0)],
                                "request_id long, model_id long, pressure double, temperature double, "
                                "motor_current double")
    out = {r.request_id: r for r in S.score_by_model_column(req, S.load_models(models, nodes)).collect()}
    assert out[1].status == "ok" and out[1].probability is not None
    assert out[2].status == "unknown_model" and out[2].probability is None and out[2].prediction is None
    assert out[3].status == "unknown_model"


def _scores(spark):
    # Labelled scores with a hand-computed report: tp 3, fn 2, fp 1, tn 2.
    rows = [(1, 0.9), (1, 0.8), (1, 0.625), (1, 0.5), (1, 0.2), (0, 0.7), (0, 0.3), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, probability double")
    return df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def test_class_never_predicted_has_zero_precision(spark):
    df = spark.createDataFrame([(1, 0.1), (0, 0.2)], "label int, probability double") \
        .withColumn("prediction", F.lit(0))
    rep = {r.row_label: r for r in M.class_report(df).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0


def test_roc_auc_against_pairs(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.5), (1, 0.5), (0, 0.5), (0, 0.3), (0, 0.8), (1, 0.1)]
    df = spark.createDataFrame(rows, "label int, probability double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    got = M.roc_auc(df, values_per_bucket=2).first()
    assert got.positives == 5 and got.negatives == 3 and abs(got.auc - want) < 1e-12
    one_class = spark.createDataFrame([(1, 0.3)], "label int, probability double")
    assert M.roc_auc(one_class).first().auc is None


def test_threshold_sweep_counts(spark):
    df = _scores(spark)
    rows = {round(r.threshold, 2): r for r in M.threshold_sweep(df, M.sweep_thresholds()).collect()}
    assert len(rows) == 19
    r = rows[0.5]
    assert (r.tp, r.fp, r.tn, r.fn) == (3, 1, 2, 2)


def test_deep_tree_in_a_large_registry(spark, tmp_path):
    """A chain of 60 splits scores right, and models that no request names are not loaded."""
    from compwatch.plans.scoring_queries import score_requests_table
    chain = [(1, 0, 2 * i, "pressure", float(i), 2 * i + 1, 2 * i + 2, True, None) for i in range(60)]
    leaves = [(1, 0, 2 * i + 1, None, None, None, None, None, i / 10) for i in range(60)] + [(1, 0, 120, None, None, None, None, None, 9.0)]
    nodes = spark.createDataFrame(chain + leaves, NODE_SCHEMA)
    others = spark.range(250_000).selectExpr("id % 40 + 2 as model_id", "cast(id div 40 as int) tree_id", "0 as node_id", "0D as leaf")
    nodes.unionByName(others, allowMissingColumns=True).write.parquet(f"{tmp_path}/model_nodes.parquet")
    spark.createDataFrame([(i, 0.0, 0.5, ["pressure"]) for i in range(1, 42)], MODEL_SCHEMA).write.parquet(f"{tmp_path}/models.parquet")
    requests = [(i, 1, 1, value) for i, value in enumerate([None, 0.0, 30.5, 59.0, 99.0])] + [(5, 1, 77, 1.0)]
    spark.createDataFrame(requests, "request_id long, unit_id long, model_id long, pressure double").selectExpr(
        "*", "timestamp'2024-03-05' requested_at", "0D temperature", "0D motor_current").write.parquet(f"{tmp_path}/score_requests.parquet")
    found = {r.request_id: r.probability for r in score_requests_table(spark, str(tmp_path)).collect()}
    assert found == {**{i: pytest.approx(1 / (1 + math.exp(-m))) for i, m in enumerate([0.0, 0.0, 3.1, 5.9, 9.0])}, 5: None}


def test_staged_margins_count_trees_below_each_round(spark):
    # The fixed two-tree model with its second tree stored as tree 2.
    shifted = [n if n[1] == 0 else (n[0], 2, *n[2:]) for n in NODES]
    models = spark.createDataFrame([(1, 0.25, 0.5, ["pressure", "temperature", "motor_current"])], MODEL_SCHEMA)
    model = S.load_model(models, spark.createDataFrame(shifted, NODE_SCHEMA), 1)
    df = spark.createDataFrame([(1, 7.0, 60.0, 1.0)], "reading_id long, pressure double, temperature double, "
                                                      "motor_current double")
    margins = S.staged_margins(df, model, keep=["reading_id"]).first().margins
    first = _walk([n for n in NODES if n[1] == 0], {"pressure": 7.0, "temperature": 60.0, "motor_current": 1.0})
    assert margins == [0.25 + first, 0.25 + first]
