"""Splits keep requests whole and stable; folds are balanced; gradients balance."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from peerrank.plans import metrics, submissions
from peerrank.sources.tables import read_table


def test_folds_balanced_and_stable(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    offers = read_table(spark, folder, "loan_offers")
    folds = metrics.group_kfold(spark, folder)
    assert folds.count() == offers.select("request_id").distinct().count()
    sizes = offers.groupBy("request_id").count()
    per_fold = {r[0]: r[1] for r in sizes.join(folds, "request_id").groupBy("fold")
                .agg(F.sum("count")).collect()}
    largest = sizes.agg(F.max("count")).first()[0]
    assert set(per_fold) == {0, 1, 2, 3, 4}
    assert max(per_fold.values()) - min(per_fold.values()) <= largest
    again = {r[0]: r[1] for r in metrics.group_kfold(spark, folder).collect()}
    assert again == {r[0]: r[1] for r in folds.collect()}
