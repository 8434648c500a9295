"""Quality rules by robust multivariate outlier detection.

Each text gets a few counts. After fixed base limits, the counts are turned into a vector of rates,
and a minimum-covariance-determinant estimate of every language and source says what is normal
there. Texts too far from it, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.llm.storage import saved

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated when it occurs again.
WINDOW = 8
#: Least share of a group's texts that its estimate rests on.
CORE = 0.5
#: Rounds that concentrate the estimate on the texts nearest to it.
ROUNDS = 5
#: Squared distance beyond which a text is rejected: about one in a thousand for four normal rates.
CUTOFF = 18.5
#: Spread below which differences in a rate mean nothing, in the units of ``rates``.
LEAST_SPREAD = (0.12, 0.06, 0.06, 0.1)
#: Median of the chi-square distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567

_DIMS = len(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(_DIMS) for j in range(i + 1)]
#: Odd multipliers that mix the words of a window into one number.
_MIX = np.random.default_rng(11).integers(1 << 62, size=WINDOW, dtype=np.int64).view(np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a WINDOW-word window found twice or more, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    own = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    mixed = sum(own[k:k + n] * _MIX[k] for k in range(WINDOW))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[0]
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(same):
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(own, WINDOW)
    same = same[(windows[order[same]] == windows[order[same + 1]]).all(axis=1)]
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The COUNTS of one text; words are runs of anything but ASCII white space. Null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line in seen:
            again += 1
        elif line.strip(" \t\n\r\x0b\x0c"):
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(data.count(s) for s in SYMBOLS),
            again, repeated_words(words))


def text_counts(text: Column | str) -> Column:
    """The COUNTS of a text column as a struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")

    return counts(text)


def rates() -> list[Column]:
    """The vector that texts are compared by: mean word length on the log scale, and the square roots of
    the symbols per character, repeated lines per word and repeated words per word."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_dup_lines") / words),
            F.sqrt(F.col("n_repeat_words") / words)]


def _estimates(sums: DataFrame) -> DataFrame:
    """(key, centre, precision) from each group's count, sums and sums of products."""

    def solve(batches):
        for pdf in batches:
            n = pdf["n"].to_numpy(float)
            mean = np.stack([pdf[f"s{i}"] / n for i in range(_DIMS)], axis=1)
            spread = np.zeros((len(pdf), _DIMS, _DIMS))
            for i, j in _PAIRS:
                spread[:, i, j] = spread[:, j, i] = pdf[f"p{i}{j}"] / n - mean[:, i] * mean[:, j]
            precision = np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD)))
            yield pd.DataFrame({"key": pdf["key"], "centre": list(mean), "precision": list(precision.reshape(-1, _DIMS**2))})

    return sums.mapInPandas(solve, "key string, centre array<double>, precision array<double>")


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from ``centre``."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(_DIMS)]
    return sum(off[i] * off[j] * F.col("precision")[_DIMS * i + j] * (1 if i == j else 2) for i, j in _PAIRS)


def robust_distances(vectors: DataFrame) -> DataFrame:
    """``vectors(key, x0, ...)`` with the squared distance d2 from the robust estimate of their key.

    The estimate starts at the medians and quartile ranges. Each round keeps the half of a group that is
    nearest to it and takes that half's mean and covariance, which never raises the determinant. All rows
    of a group count, by aggregates that combine before the shuffle. A constant rate or a tiny group is no
    obstacle: every rate has a least spread.
    """
    quartiles = vectors.groupBy("key").agg(
        *(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i in range(_DIMS)))
    wide = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i]**2 for i in range(_DIMS)]
    estimate = quartiles.select(
        "key", F.array(*(F.col(f"q{i}")[1] for i in range(_DIMS))).alias("centre"),
        F.array(*(1 / wide[i] if i == j else F.lit(0.0) for i in range(_DIMS) for j in range(_DIMS))).alias("precision"))
    for _ in range(ROUNDS):
        far = vectors.join(saved(estimate), "key").withColumn("d2", _distance())
        limit = far.groupBy("key").agg(F.percentile_approx("d2", CORE, 10_000).alias("limit"))
        core = far.join(limit, "key").where("d2 <= limit")
        estimate = _estimates(core.groupBy("key").agg(
            F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(_DIMS)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in _PAIRS)))
    far = vectors.join(saved(estimate), "key").withColumn("d2", _distance())
    # The half nearest to the centre spreads less than all: distances are scaled to the expected median.
    scale = far.groupBy("key").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("d2", 0.5, 10_000) / CHI2_MEDIAN).alias("scale"))
    return far.join(scale, "key").withColumn("d2", F.col("d2") / F.col("scale")).drop("scale", "centre", "precision")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"),
          *, min_words: int = 20, max_repeat_pct: int = 30, cutoff: float = CUTOFF) -> DataFrame:
    """(id, COUNTS, base_failed, kept) per row of ``docs``.

    A text fails the base limits with fewer than ``min_words`` words or more than ``max_repeat_pct``
    percent repeated ones. The rest is kept unless it is an outlier in its group. Null groups are groups
    of their own; repeated rows return once each.
    """
    counted = saved(docs.select(F.col(id_col).alias("id"),
                                F.to_json(F.struct(*(F.col(c).alias(f"g{k}") for k, c in enumerate(group_cols)))).alias("key"),
                                text_counts(text_col).alias("counts")).select("id", "key", "counts.*"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    columns = ["id", *COUNTS]
    vectors = counted.where(~failed).select("key", *columns, *(r.alias(f"x{i}") for i, r in enumerate(rates())))
    judged = robust_distances(vectors).select(*columns, F.lit(False).alias("base_failed"), (F.col("d2") <= cutoff).alias("kept"))
    return judged.unionAll(counted.where(failed).select(*columns, F.lit(True), F.lit(False)))
