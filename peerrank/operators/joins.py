"""Attaching application features to offers."""

from __future__ import annotations

from pyspark.sql import DataFrame

FEATURE_KEYS = ("app_id", "date_part")


def join_features(offers: DataFrame, features: DataFrame, how: str = "inner",
                  keys=FEATURE_KEYS) -> DataFrame:
    """Offers paired with every feature row of the same keys.

    Keys compare exactly and null never matches. Repeated feature rows
    repeat the offer; ``how='left'`` keeps unmatched offers with null
    features. Adaptive execution picks broadcast or sort-merge at run time
    and splits a skewed key.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    extra = [c for c in features.columns if c not in keys]
    joined = offers.join(features, list(keys), how)
    return joined.select(*[offers[c] if c not in keys else c for c in offers.columns],
                         *[features[c] for c in extra])
