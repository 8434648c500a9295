"""A tree-ensemble ranker and its storage format.

A model is a set of binary trees. An inner node tests one feature column:
a null or NaN value goes to the side ``missing_goes_left`` names, any other
value goes left when it is below ``threshold`` or, where the node has
``left_codes``, when it is one of these codes. A leaf adds its
``leaf_value`` to the score, and the score of a row is the sum over trees.
``gain`` says how much a split lowered the training loss. Tables without
these two columns can be read too.

The node table has the columns of ``NODE_SCHEMA``. Trees are bounded by the
model size, not the data, so they are collected once on the Spark driver,
broadcast, and applied to Arrow batches in vectorised NumPy; only the
feature columns a model uses leave the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("tree_id", T.LongType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("feature", T.StringType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("missing_goes_left", T.BooleanType(), True),
    T.StructField("left_child", T.LongType(), True),
    T.StructField("right_child", T.LongType(), True),
    T.StructField("leaf_value", T.DoubleType(), True),
    T.StructField("left_codes", T.ArrayType(T.IntegerType()), True),
    T.StructField("gain", T.DoubleType(), True),
])


@dataclass
class Tree:
    """One tree as flat arrays indexed by dense node position; root at 0."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    # For nodes that test codes: which go left. One row per node; the last column stands for all higher codes.
    codes: np.ndarray | None = None
    tests_codes: np.ndarray | None = None

    def steps(self, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The walks level by level: rows that take a step, the nodes they leave and those they enter.

        ``columns`` is (n_features, n_rows).
        """
        n = columns.shape[1]
        node = np.zeros(n, dtype=np.int64)
        rows = np.arange(n)
        for _ in range(self.depth):
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            idx = rows[inner]
            nd = node[inner]
            x = columns[f[inner], idx]
            missing = np.isnan(x)
            below = x < self.threshold[nd]
            if self.codes is not None:
                code = np.clip(np.where(missing, -1, x), -1, self.codes.shape[1] - 1).astype(np.int64)
                below = np.where(self.tests_codes[nd], self.codes[nd, code], below)
            go_left = np.where(missing, self.missing_left[nd], below)
            node[idx] = np.where(go_left, self.left[nd], self.right[nd])
            yield idx, nd, node[idx]

    def apply(self, columns: np.ndarray) -> np.ndarray:
        """Leaf value reached by each row."""
        node = np.zeros(columns.shape[1], dtype=np.int64)
        for rows, _, entered in self.steps(columns):
            node[rows] = entered
        return self.value[node]


@dataclass
class TreeEnsemble:
    """A named tree ensemble over named feature columns."""

    name: str
    features: list[str]
    trees: list[Tree]
    nodes: pd.DataFrame
    meta: dict = field(default_factory=dict)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, name: str | None = None,
                   meta: dict | None = None) -> "TreeEnsemble":
        """Build from node rows; every tree must be whole from node 0."""
        if name is None:
            names = nodes["model"].unique()
            if len(names) != 1:
                raise ValueError("node rows of several models; name one")
            name = str(names[0])
        nodes = nodes[nodes["model"] == name].sort_values(["tree_id", "node_id"])
        if nodes.empty:
            raise ValueError(f"no trees for model {name!r}")
        features = sorted({f for f in nodes["feature"].dropna().unique()})
        fidx = {f: i for i, f in enumerate(features)}
        trees = []
        for _, t in nodes.groupby("tree_id", sort=True):
            trees.append(_build_tree(t, fidx))
        return cls(name, features, trees, nodes.reset_index(drop=True), meta or {})

    @classmethod
    def from_table(cls, table: DataFrame, name: str) -> "TreeEnsemble":
        """Collect one model's nodes from a node table (bounded by model size)."""
        return cls.from_nodes(table.where(F.col("model") == name).toPandas(), name)

    def predict_arrays(self, columns: np.ndarray) -> np.ndarray:
        total = np.zeros(columns.shape[1], dtype=np.float64)
        for tree in self.trees:
            total += tree.apply(columns)
        return total

    def predict_pandas(self, pdf: pd.DataFrame) -> np.ndarray:
        if not self.features:
            cols = np.zeros((0, len(pdf)))
        else:
            cols = np.vstack([pd.to_numeric(pdf[f], errors="coerce").to_numpy(
                dtype=np.float64, na_value=np.nan) for f in self.features])
        return self.predict_arrays(cols)

    def score(self, df: DataFrame, keep=None, output: str = "score") -> DataFrame:
        """``keep`` columns of ``df`` plus the model's score, per row.

        Rows are scored where they lie; the result does not depend on how
        they are partitioned.
        """
        keep = list(keep if keep is not None else [c for c in df.columns])
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise ValueError(f"model {self.name} needs columns: {', '.join(missing)}")
        spark = df.sparkSession
        model = spark.sparkContext.broadcast(TreeEnsemble(self.name, self.features, self.trees, None))
        feats = self.features
        fcols = [f"_f{i}" for i in range(len(feats))]
        projected = df.select(*[F.col(c) for c in keep],
                              *[F.col(f).cast("double").alias(fc) for f, fc in zip(feats, fcols)])
        out_schema = T.StructType([df.schema[c] for c in keep]
                                  + [T.StructField(output, T.DoubleType(), False)])

        def run(batches):
            ensemble = model.value
            for pdf in batches:
                cols = (np.vstack([pdf[c].to_numpy(dtype=np.float64, na_value=np.nan)
                                   for c in fcols]) if fcols else np.zeros((0, len(pdf))))
                out = pdf[keep].copy()
                out[output] = ensemble.predict_arrays(cols)
                yield out

        return projected.mapInPandas(run, out_schema)

    def node_frame(self, spark: SparkSession) -> DataFrame:
        def plain(value, kind):
            if isinstance(value, (list, tuple, np.ndarray)):
                return [int(v) for v in value]
            return None if pd.isna(value) else kind(value)

        kinds = (str, int, int, str, float, bool, int, int, float, list, float)
        rows = self.nodes.reindex(columns=NODE_SCHEMA.names).itertuples(index=False, name=None)
        return spark.createDataFrame([tuple(map(plain, row, kinds)) for row in rows], NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the model under ``path``: nodes as Parquet, metadata as JSON text."""
        base = path.rstrip("/")
        self.node_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{base}/nodes")
        meta = {"name": self.name, "features": self.features, **self.meta}
        spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string") \
            .coalesce(1).write.mode("errorifexists").text(f"{base}/metadata")
        return base

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Read a model written by :meth:`save` from its path alone."""
        base = path.rstrip("/")
        meta = json.loads(spark.read.text(f"{base}/metadata").first()[0])
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{base}/nodes").toPandas()
        name = meta.pop("name")
        meta.pop("features", None)
        return cls.from_nodes(nodes, name, meta)


def _build_tree(t: pd.DataFrame, fidx: dict) -> Tree:
    """Flat arrays of one tree.

    Damaged node rows are read the way the walk rule reads them: a null
    threshold compares false (go right), a null missing direction goes
    right, a null leaf value adds nothing, and a child id naming no node
    ends that tree's walk at an extra leaf worth 0.
    """
    ids = t["node_id"].astype("int64").to_numpy()
    pos = {int(v): i for i, v in enumerate(ids)}
    if 0 not in pos:
        raise ValueError(f"tree {t['tree_id'].iloc[0]} has no root node 0")
    n = len(ids) + 1
    dead = n - 1
    feature = np.full(n, -1, dtype=np.int64)
    threshold = np.full(n, np.nan)
    missing_left = np.zeros(n, dtype=bool)
    left = np.full(n, dead, dtype=np.int64)
    right = np.full(n, dead, dtype=np.int64)
    value = np.zeros(n)
    sets = {i: np.asarray(c, dtype=np.int64) for i, c in enumerate(t.get("left_codes", ()))
            if isinstance(c, (list, np.ndarray))}
    codes = tests_codes = None
    if sets:
        codes = np.zeros((n, max((int(c.max(initial=0)) for c in sets.values())) + 2), dtype=bool)
        tests_codes = np.zeros(n, dtype=bool)
        for i, c in sets.items():
            codes[i, c], tests_codes[i] = True, True

    def child(v):
        return dead if v is None or pd.isna(v) else pos.get(int(v), dead)

    for i, row in enumerate(t.itertuples(index=False)):
        if isinstance(row.feature, str):
            feature[i] = fidx[row.feature]
            threshold[i] = np.nan if pd.isna(row.threshold) else float(row.threshold)
            missing_left[i] = bool(row.missing_goes_left) if not pd.isna(row.missing_goes_left) else False
            left[i], right[i] = child(row.left_child), child(row.right_child)
        elif not pd.isna(row.leaf_value):
            value[i] = float(row.leaf_value)
    root = pos[0]
    if root != 0:
        order = [root] + [i for i in range(n) if i != root]
        remap = np.empty(n, dtype=np.int64)
        remap[order] = np.arange(n)
        feature, threshold, missing_left, value = (a[order] for a in
                                                   (feature, threshold, missing_left, value))
        left, right = remap[left[order]], remap[right[order]]
        if sets:
            codes, tests_codes = codes[order], tests_codes[order]
    depth = _depth(feature, left, right)
    return Tree(feature, threshold, missing_left, left, right, value, depth, codes, tests_codes)


def _depth(feature, left, right) -> int:
    """Longest root-to-leaf path; a walk longer than the node count means a cycle."""
    depth, frontier = 0, {0}
    while True:
        nxt = set()
        for i in frontier:
            if feature[i] >= 0:
                nxt.update((int(left[i]), int(right[i])))
        if not nxt:
            return depth
        depth += 1
        if depth > len(feature):
            raise ValueError("tree has a cycle")
        frontier = nxt
