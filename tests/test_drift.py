"""Drift between two tables against values worked out by hand."""

import os
from math import log

import numpy as np
import pandas as pd
import pytest

from peerrank.operators.drift import column_drift
from peerrank.plans import profiles
from peerrank.plans.features import select_features


def test_drift_of_numbers_categories_and_missing_values(spark):
    schema = "amount double, kind string"
    training = spark.createDataFrame([(float(i), "a" if i <= 5 else "b") for i in range(1, 11)], schema)
    new = spark.createDataFrame([(1.0, "a"), (0.5, "c"), (float("nan"), None), (99.0, "a")], schema)
    found = {r.column_name: r for r in column_drift(training, new, ["amount"], ["kind"]).collect()}

    def drift(shares):
        raised = [(max(p, 0.0001), max(q, 0.0001)) for p, q in shares]
        return sum((q - p) * log(q / p) for p, q in raised)

    # Each training value is a decile of its own: two new values lie in the first, one in the last, one is missing.
    assert found["amount"].drift == pytest.approx(drift([(0.1, 0.5), (0.1, 0.25), (0, 0.25)] + [(0.1, 0)] * 8))
    assert found["kind"].drift == pytest.approx(drift([(0.5, 0.5), (0.5, 0), (0, 0.25), (0, 0.25)]))
    assert [(r.training_null_share, r.new_null_share) for r in found.values()] == [(0.0, 0.25)] * 2
    same = column_drift(training, training, ["amount"], ["kind"]).collect()
    assert [r.drift for r in same] == [0.0, 0.0]


def test_drift_with_an_empty_table(spark):
    schema = "amount double, kind string"
    rows = spark.createDataFrame([(1.0, None), (1.0, "a")], schema)
    empty = spark.createDataFrame([], schema)
    for training, new, shares in ((rows, empty, {(0.0, None), (0.5, None)}), (empty, rows, {(None, 0.0), (None, 0.5)})):
        found = column_drift(training, new, ["amount"], ["kind"]).collect()
        assert {(r.training_null_share, r.new_null_share) for r in found} == shares
        assert [r.drift for r in found] == [None, None]


def test_drift_of_offers_equals_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.column_name: r for r in profiles.offer_drift(spark, folder).collect()}
    features = select_features(spark, folder).columns
    assert len(features) == 61 and len(found) == 16 and set(found) < set(features)
    old, new = (pd.read_parquet(f"{folder}/{t}.parquet").drop_duplicates("offer_id") for t in ("loan_offers", "new_offers"))
    for column in ("limit", "term", "variant_no"):
        known = np.sort(old[column].dropna().to_numpy())
        # The smallest value with at least j/10 of the values at or below it.
        edges = [known[-(-j * len(known) // 10) - 1] for j in range(1, 10)]
        bins = [np.where(t[column].isna(), -1, np.searchsorted(edges, t[column], side="left")) for t in (old, new)]
        p, q = (np.maximum([(b == i).mean() for i in range(-1, 10)], 0.0001) for b in bins)
        assert found[column].drift == pytest.approx(((q - p) * np.log(q / p)).sum(), abs=1e-12)
        assert found[column].new_null_share == pytest.approx(new[column].isna().mean())
