import math
import random

from tidemark.operators.stats import exact_percentiles


def test_exact_percentiles_match_sorting_with_ties_and_negatives(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.choice([250.0, 250.0, 251.5, 10.0, -3.0, 1e6]))) for _ in range(3000)]
    rows += [("cold", float(rng.uniform(0, 1000))) for _ in range(77)]
    rows += [("one", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90, r.p99) for r in exact_percentiles(df, ["g"], "v", [50, 90, 99]).collect()}
    for g in ("hot", "cold", "one"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        want = tuple(values[max(1, math.ceil(p * n / 100)) - 1] for p in (50, 90, 99))
        assert got[g] == want
