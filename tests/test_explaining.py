"""Screening of single features, and scores split into contributions."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from peerrank.operators.screening import request_gains, screen
from peerrank.plans import features, metrics, submissions
from peerrank.plans.prepare import model_features


def plain_mean(offers: pd.DataFrame, column: str, high: bool) -> float:
    """Mean NDCG@5 by sorting every request."""
    found = []
    for _, request in offers.groupby("request_id"):
        key = -request[column] if high else request[column]
        deals = request.assign(key=key).sort_values(["key", "variant_no", "offer_id"], na_position="last")["is_deal"].to_numpy()
        if deals.sum():
            weights = 1 / np.log2(np.arange(2, 7))
            found.append((deals[:5] * weights[:len(deals)]).sum() / weights[:deals.sum()].sum())
    return float(np.mean(found))


def test_screening_equals_sorting(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"offer_id": np.arange(400), "request_id": rng.integers(0, 50, 400), "variant_no": rng.integers(1, 5, 400),
                         "is_deal": (rng.random(400) < 0.15).astype(int), "a": rng.integers(0, 4, 400).astype(float), "b": rng.random(400)})
    rows.loc[rng.random(400) < 0.3, "a"] = np.nan
    offers = spark.createDataFrame(rows).withColumn("a", F.when(~F.isnan("a"), F.col("a"))).repartition(5)
    found = {r.feature: r for r in screen(offers, ["a", "b"]).collect()}
    for name in "ab":
        assert found[name].high_first_ndcg_at_5 == pytest.approx(plain_mean(rows, name, True))
        assert found[name].low_first_ndcg_at_5 == pytest.approx(plain_mean(rows, name, False))
        assert found[name].n_requests == rows[rows.is_deal == 1].request_id.nunique()
    none = screen(offers.where("is_deal = 0"), ["a"]).first()
    assert tuple(none) == ("a", None, None, 0)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_lowest_rate_first_is_the_baseline(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    found = {r.feature: r for r in features.screen_features(spark, folder).collect()}
    assert len(found) == 60
    baseline = metrics.baseline_ndcg_lowest_rate(spark, folder).first().asDict()
    assert found["rate"].low_first_ndcg_at_5 == pytest.approx(next(v for k, v in baseline.items() if "ndcg" in k))


def test_requests_are_compared_where_their_offers_are(spark):
    offers = spark.range(100).selectExpr("id as offer_id", "id % 20 as request_id", "id % 4 as app_id", "1 as variant_no",
                                         "int(id < 20) as is_deal", "double(id) as a").repartition(4, "app_id")
    plan = request_gains(offers, ["a"], dealt_by=("app_id",))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("large_group", [100_000, 50])
def test_screening_of_shared_requests_and_large_applications(spark, data_root, monkeypatch, large_group):
    monkeypatch.setattr(features, "LARGE_GROUP", large_group)
    offers = features._offers(spark, os.path.join(data_root, "sf0.001"))
    # Made up for this test: a third of the applications share their requests with others.
    shared = F.when(F.col("app_id") % 3 == 0, F.col("app_id") % 20).otherwise(F.col("request_id"))
    given = offers.withColumn("request_id", shared).localCheckpoint()
    monkeypatch.setattr(features, "_offers", lambda *_: given)
    prepared = features.prepared_offers(spark, "")
    expected = {r.feature: tuple(r)[1:] for r in screen(prepared, model_features(prepared)).collect()}
    found = {r.feature: tuple(r)[1:] for r in features.screen_features(spark, "").collect()}
    assert found.keys() == expected.keys()
    assert all(found[f] == pytest.approx(expected[f]) for f in found)
