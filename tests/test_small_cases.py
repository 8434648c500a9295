"""Hand-computed cases: ties, nulls, lone rows, ISO weeks, NDCG positions, parsing."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from peerrank.functions.calendar import calendar_columns, parse_date
from peerrank.functions.numeric import parse_number, unreadable_counts
from peerrank.operators import ndcg, scores
from peerrank.operators.peer_features import peer_features
from peerrank.operators.scores import blend_weights

WINDOW_ROWS = [
    # offer_id, app_id, rate
    (1, 1, 10.0), (2, 1, 10.0), (3, 1, 12.0), (4, 1, 15.0), (5, 1, None),
    (6, 2, 9.0), (7, None, 7.0),
]


def _peer_frame(spark):
    rows = [(o, a, r, 1.0, 12, 5.0, 1.0, v) for v, (o, a, r) in enumerate(WINDOW_ROWS, start=1)]
    return spark.createDataFrame(
        rows, "offer_id long, app_id long, rate double, limit double, term int, eva double, "
              "ncl double, variant_no int")


def test_window_features_on_ties_nulls_and_lone_rows(spark):
    wanted = ("rate_rank_in_app", "rate_diff_from_best", "rate_pct_in_app", "rate_zscore_in_app")
    got = {r["offer_id"]: r for r in peer_features(_peer_frame(spark), wanted).collect()}
    expected = {
        1: (1, 0.0, 0.375, -0.740582), 2: (1, 0.0, 0.375, -0.740582),
        3: (2, 2.0, 0.75, 0.105797), 4: (3, 5.0, 1.0, 1.375366),
        5: (None, None, None, None), 6: (1, 0.0, 1.0, None), 7: (None, None, None, None),
    }
    for offer, values in expected.items():
        row = got[offer]
        for name, want in zip(wanted, values):
            have = row[name]
            if want is None:
                assert have is None, (offer, name, have)
            else:
                assert have == pytest.approx(want, abs=1e-6), (offer, name)


def test_repeated_rows_count_as_members_but_give_one_row(spark):
    base = [(1, 1, 10.0), (1, 1, 10.0), (2, 1, 20.0)]
    frame = spark.createDataFrame(
        [(o, a, r, 1.0, 12, 1.0, 1.0, 1) for o, a, r in base],
        "offer_id long, app_id long, rate double, limit double, term int, eva double, "
        "ncl double, variant_no int")
    got = {r["offer_id"]: r for r in peer_features(
        frame, ("offers_cnt_per_app", "rate_pct_in_app", "delta_rate_vs_app_mean")).collect()}
    assert len(got) == 2
    assert got[1]["offers_cnt_per_app"] == 3
    assert got[1]["rate_pct_in_app"] == pytest.approx(1.5 / 3)
    assert got[2]["delta_rate_vs_app_mean"] == pytest.approx(20 - 40 / 3)


def _members(spark):
    rows = [(o, o % 3, float(o * 7 % 4) if o % 5 else None, float(o % 2), 12 + o % 3, float(o % 6), 1.0, o % 4)
            for o in range(40) if o % 3 or o < 10]
    return spark.createDataFrame(
        rows + rows[:3], "offer_id long, app_id long, rate double, limit double, term int, eva double, "
                         "ncl double, variant_no int")


def test_large_groups_compare_as_small_ones(spark):
    def features(large_group):
        found = peer_features(_members(spark), large_group=large_group)
        return found.select(*[F.round(c, 9).alias(c) for c in sorted(found.columns)]).orderBy("offer_id").collect()

    whole = features(100)
    assert len(whole) == 30
    # With a bound of 10 rows there are groups of both kinds.
    assert features(10) == whole
    assert features(0) == whole


def test_rows_of_small_groups_are_shuffled_once(spark):
    plan = peer_features(_members(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


NDCG_LISTS = [([1], 1.0), ([0, 1, 0], 0.630930), ([0, 0, 0, 0, 1], 0.386853),
              ([0, 0, 0, 0, 0, 1], 0.0), ([1, 0, 1], 0.919721), ([0, 0, 0], None)]


def test_ndcg_positions_and_mean(spark):
    rows = []
    for req, (labels, _) in enumerate(NDCG_LISTS):
        for i, y in enumerate(labels):
            rows.append((req * 100 + i, req, i + 1, float(-i), y))
    frame = spark.createDataFrame(rows, "offer_id long, request_id long, variant_no int, "
                                        "score double, is_deal int")
    per = {r["request_id"]: r["ndcg_at_5"] for r in
           ndcg.ndcg_by_request(scores.positions(frame), 5).collect()}
    for req, (_, want) in enumerate(NDCG_LISTS):
        assert (per[req] is None) if want is None else per[req] == pytest.approx(want, abs=1e-6)
    mean = ndcg.rank_and_score(frame, 5).first()
    assert mean["mean_ndcg"] == pytest.approx(0.587501, abs=1e-6)
    assert mean["n_requests"] == 5


def test_null_scores_rank_last_then_variant(spark):
    rows = [(1, 1, 2, None, 1), (2, 1, 1, None, 0), (3, 1, 3, 0.5, 0)]
    frame = spark.createDataFrame(rows, "offer_id long, request_id long, variant_no int, "
                                        "score double, is_deal int")
    pos = {r["offer_id"]: r["position"] for r in scores.positions(frame).collect()}
    assert pos == {3: 1, 2: 2, 1: 3}


@pytest.mark.parametrize("text,value,day,weekday,week,start,end", [
    ("2021-01-01", dt.date(2021, 1, 1), 1, 4, 53, 1, 0),
    ("2023-12-31", dt.date(2023, 12, 31), 31, 6, 52, 0, 1),
    (" 2024-02-29\t", dt.date(2024, 2, 29), 29, 3, 9, 0, 1),
    ("2024-12-30", dt.date(2024, 12, 30), 30, 0, 1, 0, 0),
])
def test_calendar(spark, text, value, day, weekday, week, start, end):
    frame = spark.createDataFrame([(text,)], "d string").select(parse_date("d").alias("d"))
    row = frame.select("d", *[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]).first()
    assert (row["d"], row["day"], row["weekday"], row["week"], row["is_month_start"],
            row["is_month_end"]) == (value, day, weekday, week, start, end)


@pytest.mark.parametrize("text", ["2024-02-30", "2024-1-05", "05.01.2024", "", None, "junk"])
def test_bad_dates_are_null(spark, text):
    frame = spark.createDataFrame([(text,)], "d string")
    assert frame.select(parse_date("d")).first()[0] is None


@pytest.mark.parametrize("text,value", [
    ("12.5", 12.5), ("  7 ", 7.0), ("\t-3.25\n", -3.25), ("5.", 5.0), (".5", 0.5), ("+2", 2.0),
    ("1e3", 1000.0), ("2.5E-2", 0.025), ("NaN", None), ("nan", None), ("inf", None),
    ("1e400", None), ("23,2", None), ("24.2%", None), ("n/a", None), ("-", None),
    ("null", None), ("", None), ("   ", None), (None, None), ("1.2.3", None), ("1d", None),
])
def test_number_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0]
    assert got == value or (value is not None and math.isclose(got, value))


def test_unreadable_counts_skip_empty_and_null(spark):
    frame = spark.createDataFrame([("1",), ("x",), ("",), (None,), ("2,5",)], "rate string")
    assert unreadable_counts(frame, ("rate",)).first()["n_unreadable"] == 2


def test_blend_weights_infer_the_last():
    assert blend_weights(3, (0.5, 0.3)) == pytest.approx([0.5, 0.3, 0.2])
    assert 1 * 0.5 + 2 * 0.3 + 4 * 0.2 == pytest.approx(1.9)
    with pytest.raises(ValueError):
        blend_weights(4, (0.5, 0.3))


def test_blend_is_null_when_a_score_is_missing(spark):
    frame = spark.createDataFrame([(1.0, 2.0, 4.0), (1.0, None, 4.0)], "a double, b double, c double")
    got = [r["score"] for r in scores.blend(frame, ["a", "b", "c"], [0.5, 0.3, 0.2]).collect()]
    assert got[0] == pytest.approx(1.9) and got[1] is None
