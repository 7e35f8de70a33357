"""The failure model beats the constant training rate on held-out runs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.operators import model as M
from tidemark.plans.context import Extract

SPLIT = dt.date(2024, 2, 26)


def log_loss(pairs):
    total = 0.0
    for p, y in pairs:
        p = min(max(p, 1e-15), 1 - 1e-15)
        total -= y * math.log(p) + (1 - y) * math.log(1 - p)
    return total / len(pairs)


def test_held_out_log_loss_beats_training_rate(spark, data_root):
    x = Extract(spark, f"{data_root}/sf0.1")
    ex = M.failure_examples(x.responses, x.runs)
    base = ex.where(F.col("as_of") < F.lit(SPLIT)).agg(F.avg("failed")).first()[0]
    scored = M.fetch_failure_model(x.responses, x.runs, SPLIT).join(ex.select("response_id", "failed"), "response_id")
    pairs = [(r.p_fail, r.failed) for r in scored.collect()]
    assert pairs and all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert log_loss(pairs) <= log_loss([(base, y) for _, y in pairs])
