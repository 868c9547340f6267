"""The goal classifier: held-out quality and metrics that agree with the predictions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from goaltag.plans import classifier as C


def test_held_out_quality_and_metrics(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    preds = C.held_out_predictions(spark, data_dir, os.path.join(scratch, "model")).cache()
    assert preds.filter(~C.held_out(F.col("text_id"))).count() == 0
    confident = preds.filter(F.col("agreement") >= C.MIN_EVAL_AGREEMENT).cache()
    accuracy = confident.filter(F.col("goal") == F.col("predicted_goal")).count() / \
        confident.count()
    assert accuracy >= 0.8
    assert preds.filter(~F.col("probability").between(0, 1)).count() == 0
    metrics = {r["goal"]: r for r in C.per_goal_metrics(confident).collect()}
    assert sorted(metrics) == list(range(1, 18))
    assert sum(r["support"] for r in metrics.values()) == confident.count()
    f1s = [r["f1"] or 0.0 for r in metrics.values() if r["support"] > 0]
    assert sum(f1s) / len(f1s) >= 0.7
    assert os.path.isdir(os.path.join(scratch, "model", "stages"))
    scored = C.classify_patents(spark, data_dir, os.path.join(scratch, "model"))
    assert scored.count() > 0 and scored.filter(~F.col("predicted_goal").between(1, 17)).count() == 0
