"""Column names, constants and the two ranker presets.

The values below are the defaults of the offer pipeline. Every function
takes column names as arguments, so these are only defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Small constant added to denominators of the relative features.
EPS = 0.0001

# Cut-off of the ranking metric.
NDCG_K = 5

# Seed of the request split, the row and column sampling and the folds.
SEED = 42

# Share of requests sent to the validation side.
VALIDATION_SHARE = 0.2

# Number of cross-validation folds.
N_FOLDS = 5

# Key columns.
APP_KEY = "app_id"
REQUEST_KEY = "request_id"
OFFER_KEY = "offer_id"
VARIANT_KEY = "variant_no"
LABEL = "is_deal"

# Numeric columns delivered as text.
NUMERIC_TEXT_COLUMNS = ("rate", "eva", "eva_perc", "ncl")

# Category columns of the offers.
CATEGORY_COLUMNS = (
    "channel",
    "offer_type",
    "verif_compl",
    "risk_level_map",
    "verif_need",
    "need_2ndfl",
)
ORDINAL_COLUMNS = ("verif_compl", "risk_level_map", "verif_need", "need_2ndfl")
NOMINAL_COLUMNS = ("channel", "offer_type")

# Columns every offer table must carry; the training side also needs the label.
REQUIRED_OFFER_COLUMNS = (
    "offer_id",
    "app_id",
    "request_id",
    "variant_no",
    "request_received",
    "date_part",
    "limit",
    "req_loan_amount",
    "term",
    "req_term",
    "rate",
    "eva",
    "eva_perc",
    "ncl",
    "channel",
    "offer_type",
    "verif_compl",
    "risk_level_map",
    "verif_need",
    "need_2ndfl",
)
REQUIRED_FEATURE_COLUMNS = ("app_id", "date_part")

# Identifier and time columns that never reach the model.
DROP_FROM_MODEL = ("app_id", "request_received", "request_id", "offer_id", "date_part")

# Event-date columns of the application features that are always dropped.
LISTED_DROPS = ("gp_date", "ei_date", "nb_date")


@dataclass(frozen=True)
class RankerPreset:
    """Hyperparameters of one boosted-ranker run.

    ``max_leaves`` of None means no leaf cap. ``min_child_rows`` and
    ``min_child_hessian`` bound the size of every child of a split.
    ``patience`` of None disables early stopping.
    """

    name: str
    rounds: int
    learning_rate: float
    max_depth: int
    max_leaves: int | None
    min_child_rows: int
    min_child_hessian: float
    row_share: float
    column_share: float
    l1: float
    l2: float
    patience: int | None
    seed: int = SEED
    n_bins: int = 32
    metric_k: int = NDCG_K

    def with_(self, **changes) -> "RankerPreset":
        return replace(self, **changes)


# Leaf-capped preset: leaf-wise style trees with early stopping.
LEAF_CAPPED = RankerPreset(
    name="leaf_capped",
    rounds=2000,
    learning_rate=0.02817537887612086,
    max_depth=7,
    max_leaves=115,
    min_child_rows=17,
    min_child_hessian=0.0,
    row_share=0.6839805922098774,
    column_share=0.6969647403892848,
    l1=7.060337372337844e-08,
    l2=0.0014650835886297878,
    patience=50,
)

# Depth-wise preset: a fixed number of rounds, no leaf cap.
DEPTHWISE = RankerPreset(
    name="depthwise",
    rounds=1000,
    learning_rate=0.05,
    max_depth=6,
    max_leaves=None,
    min_child_rows=1,
    min_child_hessian=10.0,
    row_share=0.8,
    column_share=0.8,
    l1=0.0,
    l2=1.0,
    patience=None,
)

# Blend weights: the first two models, then one minus their sum for a third.
BLEND_WEIGHTS = (0.5, 0.5)
