"""Tree scoring against a plain walk, storage round trips, booster determinism and resume."""

import itertools
import os

import numpy as np
import pandas as pd
import pytest

from peerrank.config import CATEGORY_COLUMNS
from peerrank.operators import ndcg
from peerrank.plans import metrics, submissions
from peerrank.sources.tables import read_table


def _walk(nodes: pd.DataFrame, row: dict) -> float:
    total = 0.0
    for _, tree in nodes.groupby("tree_id"):
        by_id = {int(n.node_id): n for n in tree.itertuples()}
        node = by_id[0]
        while isinstance(node.feature, str):
            x = row[node.feature]
            if x is None or (isinstance(x, float) and np.isnan(x)):
                nxt = node.left_child if node.missing_goes_left else node.right_child
            else:
                nxt = node.left_child if x < node.threshold else node.right_child
            node = by_id[int(nxt)]
        total += node.leaf_value
    return total


def test_saved_trees_score_like_a_plain_walk(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    model = submissions.saved_model(spark, folder, "ranker_v1")
    prepared = submissions.prepared_new_offers(spark, folder)
    scored = {r["offer_id"]: r["score"] for r in
              model.score(prepared, keep=["offer_id"]).collect()}
    rows = prepared.select("offer_id", *model.features).limit(300).collect()
    for r in rows:
        assert scored[r["offer_id"]] == pytest.approx(_walk(model.nodes, r.asDict()), abs=1e-12)


def test_model_roundtrip_is_exact(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    out = submissions.model_roundtrip(spark, folder, path=f"{scratch_dir}/model")
    assert out.where("score_before <> score_after or score_after is null").count() == 0
    assert out.count() == read_table(spark, folder, "new_offers").select("offer_id").distinct().count()


def test_submission_file_round_trip(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    back = submissions.write_submission(spark, folder, out_dir=scratch_dir)
    assert os.path.isfile(f"{scratch_dir}/model_a.csv")
    with open(f"{scratch_dir}/model_a.csv") as fh:
        header = fh.readline().strip()
        keys = [tuple(map(int, line.split(";")[:2])) for line in fh]
    assert header == "request_id;variant_no;score"
    assert keys == sorted(keys)
    stored = (read_table(spark, folder, "new_offers").select("request_id", "variant_no").distinct())
    assert back.count() == stored.count()


def _same_trees(a, b):
    pd.testing.assert_frame_equal(a.model.nodes, b.model.nodes)
    assert a.curve["ndcg"].tolist() == b.curve["ndcg"].tolist()


def _lists(spark, n_requests=400):
    """Requests of five offers made up for these tests; the deal is the offer whose code is 1, 4 or 6."""
    rng = np.random.default_rng(5)
    rows = []
    for request in range(n_requests):
        codes = [int(rng.choice([1, 4, 6])), *rng.choice([0, 2, 3, 5, 7], 4).tolist()]
        for variant, place in enumerate(rng.permutation(5)):
            amount = None if rng.random() < 0.1 else float(rng.normal())
            rows.append((request * 10 + variant, request, variant, codes[place], amount, int(place == 0)))
    return spark.createDataFrame(rows, "offer_id long, request_id long, variant_no int, kind int, amount double, is_deal int")
