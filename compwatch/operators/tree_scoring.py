"""Scoring with boosted-tree models stored as node tables.

A model is a set of trees in the ``model_nodes`` layout: ``tree_id``,
``node_id`` (0 is the root), ``feature``, ``threshold``, ``left_id``,
``right_id``, ``missing_left`` on split nodes and ``leaf`` on leaf nodes.
A reading walks each tree from the root: a null or NaN feature goes to the
side named by ``missing_left``, otherwise left when ``value <= threshold``.
The margin is the model's ``base_margin`` plus the leaves reached, the
probability is the logistic sigmoid of the margin, and the class is 1 when
the probability is strictly above the model's threshold.

Only the node tables of the models that a job uses reach the driver, where they
are laid out as dense per-tree arrays and sent to every executor.  The readings
never leave the executors: scoring is a narrow projection with no shuffle, and
column pruning keeps only the feature columns in the scan.  For each tree, the
rows of an Arrow batch advance one level per step with numpy gathers on flat
node tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compwatch.operators.partitioning import spread_for_cpu


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    missing_left: bool | None
    leaf: float | None


@dataclass(frozen=True)
class TreeModel:
    model_id: int
    base_margin: float
    threshold: float
    features: tuple[str, ...]
    trees: dict[int, dict[int, Node]]

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.trees)


def _collect_nodes(nodes: DataFrame, model_ids: list[int]) -> dict[int, dict[int, dict[int, Node]]]:
    wanted = nodes.filter(F.col("model_id").isin(model_ids))
    rows = wanted.select("model_id", "tree_id", "node_id", "feature", "threshold",
                         "left_id", "right_id", "missing_left", "leaf").collect()
    out: dict[int, dict[int, dict[int, Node]]] = {m: {} for m in model_ids}
    for r in rows:
        out[r.model_id].setdefault(r.tree_id, {})[r.node_id] = Node(
            r.feature, r.threshold, r.left_id, r.right_id, r.missing_left, r.leaf)
    return out


def load_models(models: DataFrame, nodes: DataFrame,
                model_ids: list[int] | None = None) -> dict[int, TreeModel]:
    """Load registered models (all, or the given ids) with their trees."""
    reg = models
    if model_ids is not None:
        reg = reg.filter(F.col("model_id").isin(model_ids))
    meta = reg.select("model_id", "base_margin", "threshold", "features").collect()
    ids = [r.model_id for r in meta]
    trees = _collect_nodes(nodes, ids) if ids else {}
    return {
        r.model_id: TreeModel(r.model_id, float(r.base_margin), float(r.threshold),
                              tuple(r.features or ()), trees.get(r.model_id, {}))
        for r in meta
    }


def load_model(models: DataFrame, nodes: DataFrame, model_id: int) -> TreeModel:
    found = load_models(models, nodes, [model_id])
    if model_id not in found:
        raise KeyError(f"model {model_id} is not registered")
    return found[model_id]


@dataclass(frozen=True)
class CompiledModel:
    """A model as dense per-tree node arrays, indexed [tree, node]."""

    base_margin: float
    threshold: float
    feature: np.ndarray       # column position of the split feature, -1 on leaves
    cut: np.ndarray           # split threshold
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf: np.ndarray
    depth: int
    # Flat tables for the walk: node g = tree * width + node_id.  Leaves loop
    # to themselves, so every tree can take the same number of steps.
    flat_feature: np.ndarray | None = None
    flat_cut: np.ndarray | None = None
    flat_missing_right: np.ndarray | None = None
    flat_children: np.ndarray | None = None
    flat_leaf: np.ndarray | None = None


def _flatten(feature: np.ndarray, cut: np.ndarray, left: np.ndarray, right: np.ndarray,
             missing_left: np.ndarray, leaf: np.ndarray) -> dict[str, np.ndarray]:
    trees, width = feature.shape
    base = (np.arange(trees) * width)[:, None]
    own = base + np.arange(width)[None, :]
    is_leaf = feature < 0
    children = np.empty((trees, width, 2), dtype=np.int64)
    children[..., 0] = np.where(is_leaf, own, base + left)
    children[..., 1] = np.where(is_leaf, own, base + right)
    return {
        "flat_feature": np.where(is_leaf, 0, feature).ravel().astype(np.int64),
        "flat_cut": np.where(is_leaf, np.inf, cut).ravel(),
        "flat_missing_right": np.where(is_leaf, False, ~missing_left).ravel(),
        "flat_children": children.reshape(-1),
        "flat_leaf": leaf.ravel(),
    }


def compile_model(model: TreeModel, feature_names: tuple[str, ...]) -> CompiledModel:
    """Check a model's trees and lay them out as arrays for vectorised walks."""
    ids = model.tree_ids
    # One extra slot per tree is a dead end: a child id with no node row
    # ends the walk there, contributing nothing.
    dead_end = 1 + max((max(t) for t in model.trees.values() if t), default=0)
    shape = (max(len(ids), 1), dead_end + 1)
    feature = np.full(shape, -1, dtype=np.int64)
    cut = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    missing_left = np.zeros(shape, dtype=bool)
    leaf = np.zeros(shape)
    for i, tree_id in enumerate(ids):
        tree = model.trees[tree_id]
        if 0 not in tree:
            continue
        for node_id, n in tree.items():
            # A node without a split feature ends the walk; a missing leaf
            # value contributes nothing, as in the SQL sum over leaves.
            if n.feature is None:
                leaf[i, node_id] = 0.0 if n.leaf is None else n.leaf
                continue
            if n.feature not in feature_names:
                raise ValueError(f"model feature {n.feature!r} is not a scoring column")
            feature[i, node_id] = feature_names.index(n.feature)
            cut[i, node_id] = np.nan if n.threshold is None else n.threshold
            left[i, node_id] = n.left_id if n.left_id in tree else dead_end
            right[i, node_id] = n.right_id if n.right_id in tree else dead_end
            missing_left[i, node_id] = bool(n.missing_left)
    if not ids:
        leaf[:] = 0.0
    return CompiledModel(model.base_margin, model.threshold, feature, cut, left, right,
                         missing_left, leaf, _depth(model),
                         **_flatten(feature, cut, left, right, missing_left, leaf))


def _depth(model: TreeModel) -> int:
    """Levels of the deepest tree. A path that is longer than its tree has nodes comes back to one: a cycle."""
    deepest = 0
    for tree_id, tree in model.trees.items():
        frontier, level = {0}, 0
        while frontier := {child for node_id in frontier if (n := tree.get(node_id)) is not None and n.feature is not None
                           for child in (n.left_id, n.right_id)}:
            level += 1
            if level > len(tree):
                raise ValueError(f"tree {tree_id} of model {model.model_id} is cyclic")
        deepest = max(deepest, level)
    return deepest


def _tree_walker(m: CompiledModel, x: np.ndarray):
    """A function giving, for tree t, the leaf value each row of ``x`` reaches.

    ``x`` is (rows x features) with NaN for missing values.  Each tree is
    walked level by level with gathers on small flat node tables (leaves
    loop to themselves, so no masking is needed); the per-tree arrays stay
    small enough for the CPU caches.
    """
    rows, n_features = x.shape
    width = m.feature.shape[1]
    by_feature = np.ascontiguousarray(x.T).ravel()
    row_ids = np.arange(rows, dtype=np.int64)
    has_gaps = bool(np.isnan(x).any())

    def leaf_of(t: int) -> np.ndarray:
        node = np.full(rows, t * width, dtype=np.int64)
        for _ in range(m.depth):
            v = by_feature[m.flat_feature[node] * rows + row_ids]
            go_right = ~(v <= m.flat_cut[node])
            if has_gaps:
                go_right = np.where(np.isnan(v), m.flat_missing_right[node], go_right)
            node = m.flat_children[2 * node + go_right]
        return m.flat_leaf[node]

    return leaf_of


def leaf_values(m: CompiledModel, x: np.ndarray) -> np.ndarray:
    """Leaf value reached in every tree: an (rows x trees) array."""
    leaf_of = _tree_walker(m, x)
    return np.column_stack([leaf_of(t) for t in range(m.feature.shape[0])]) if x.shape[0] \
        else np.zeros((0, m.feature.shape[0]))


def leaf_sum(m: CompiledModel, x: np.ndarray) -> np.ndarray:
    """Margin of every row: base_margin + (leaves added in tree order)."""
    leaf_of = _tree_walker(m, x)
    total = np.zeros(x.shape[0])
    for t in range(m.feature.shape[0]):
        total += leaf_of(t)
    return m.base_margin + total


def _matrix(columns: list[pd.Series]) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in columns]) \
        if columns else np.zeros((0, 0))


def margin_udf(compiled: CompiledModel):
    """Vectorised margin of one model over Arrow batches of feature columns."""

    @F.pandas_udf("double")
    def margin(*cols: pd.Series) -> pd.Series:
        x = _matrix(list(cols))
        return pd.Series(leaf_sum(compiled, x))

    return margin


def staged_margin_udf(compiled: CompiledModel, tree_ids: list[int]):
    """Margin after each boosting round k = 1 .. number of trees.

    Round k counts the trees whose tree_id is below k (the first k trees
    when ids run from 0); element k - 1 of the result is base_margin plus
    their leaves, added in tree order.
    """
    rounds = np.arange(1, len(tree_ids) + 1)
    used = np.searchsorted(np.asarray(tree_ids), rounds, side="left")

    @F.pandas_udf("array<double>")
    def staged(*cols: pd.Series) -> pd.Series:
        x = _matrix(list(cols))
        run = np.cumsum(leaf_values(compiled, x), axis=1)
        picked = np.where(used > 0, run[:, np.maximum(used - 1, 0)], 0.0) if len(used) else run
        return pd.Series(list(compiled.base_margin + picked))

    return staged


def routed_margin_udf(shared: Broadcast):
    """Margin under the model each row names; null for unknown models.

    ``shared`` is a broadcast dict of compiled models by id.
    """

    @F.pandas_udf("double")
    def margin(model_id: pd.Series, *cols: pd.Series) -> pd.Series:
        x = _matrix(list(cols))
        out = np.full(len(model_id), np.nan)
        known = np.zeros(len(model_id), dtype=bool)
        present = model_id.notna().to_numpy()
        ids = model_id.fillna(-1).astype("int64").to_numpy()
        for mid in np.intersect1d(ids[present], list(shared.value)).tolist():
            m = shared.value[mid]
            rows = present & (ids == mid)
            if rows.any():
                out[rows] = leaf_sum(m, x[rows])
                known |= rows
        return pd.Series(out).where(known, None)

    return margin


def node_count(model: TreeModel) -> int:
    return sum(len(t) for t in model.trees.values())


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def feature_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> dict[str, Column]:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"scoring input lacks feature columns: {', '.join(missing)}")
    return {n: F.col(n).cast("double") for n in names}


def score(df: DataFrame, model: TreeModel, keep: list[str] | None = None,
          feature_names: tuple[str, ...] = ("pressure", "temperature", "motor_current")) -> DataFrame:
    """Append ``margin``, ``probability`` and ``prediction`` under one model."""
    names = tuple(dict.fromkeys(list(feature_names) + list(model.features)))
    df = spread_for_cpu(df)
    cols = feature_columns(df, names)
    keep = list(df.columns) if keep is None else keep
    margin = margin_udf(compile_model(model, names))(*cols.values())
    scored = df.select(*keep, margin.alias("margin"))
    return scored.withColumn("probability", sigmoid(F.col("margin"))) \
        .withColumn("prediction", (F.col("probability") > F.lit(model.threshold)).cast("int"))


def staged_margins(df: DataFrame, model: TreeModel, keep: list[str],
                   feature_names: tuple[str, ...] = ("pressure", "temperature", "motor_current")) -> DataFrame:
    """Append ``margins``: the margin after each tree, in tree_id order."""
    names = tuple(dict.fromkeys(list(feature_names) + list(model.features)))
    df = spread_for_cpu(df)
    cols = feature_columns(df, names)
    staged = staged_margin_udf(compile_model(model, names), model.tree_ids)(*cols.values())
    return df.select(*keep, staged.alias("margins"))


def score_by_model_column(df: DataFrame, models: dict[int, TreeModel],
                          model_col: str = "model_id",
                          feature_names: tuple[str, ...] = ("pressure", "temperature", "motor_current")) -> DataFrame:
    """Score each row with the model its ``model_col`` names.

    Adds ``status`` (``ok`` or ``unknown_model``), ``probability`` and
    ``prediction``; rows naming no registered model get null scores.
    """
    df = spread_for_cpu(df)
    cols = feature_columns(df, feature_names)
    compiled = {mid: compile_model(m, tuple(feature_names)) for mid, m in models.items()}
    mid = F.col(model_col)
    known = mid.isin(list(models)) if models else F.lit(False)
    cutoffs = [v for model_id in sorted(models)
               for v in (F.lit(model_id).cast("long"), F.lit(models[model_id].threshold))]
    cutoff = F.try_element_at(F.create_map(*cutoffs), mid.cast("long")) \
        if models else F.lit(None).cast("double")
    margin = routed_margin_udf(df.sparkSession.sparkContext.broadcast(compiled))(mid.cast("long"), *cols.values()) if models \
        else F.lit(None).cast("double")
    out = df.select(*df.columns,
                    F.when(known, F.lit("ok")).otherwise(F.lit("unknown_model")).alias("status"),
                    F.when(known, margin).alias("_margin"), cutoff.alias("_cutoff"))
    out = out.withColumn("probability", sigmoid(F.col("_margin")))
    out = out.withColumn("prediction", (F.col("probability") > F.col("_cutoff")).cast("int"))
    return out.drop("_margin", "_cutoff")


def feature_effects(df: DataFrame, models: dict[int, TreeModel], model_col: str = "model_id",
                    feature_names: tuple[str, ...] = ("pressure", "temperature", "motor_current")) -> DataFrame:
    """Append ``effect_<feature>``: the row's margin minus its margin if that feature alone were missing.

    Effects are rounded to 6 decimals. A feature that is missing already or
    that the model doesn't use has effect 0.
    """
    cols = feature_columns(df, feature_names)
    compiled = {mid: compile_model(m, tuple(feature_names)) for mid, m in models.items()}
    margin = routed_margin_udf(df.sparkSession.sparkContext.broadcast(compiled))
    missing = F.lit(None).cast("double")
    mid = F.col(model_col).cast("long")
    margins = df.select(*df.columns, margin(mid, *cols.values()).alias("_margin"), *[
        margin(mid, *[missing if other == name else c for other, c in cols.items()]).alias(f"_without_{name}")
        for name in cols])
    return margins.select(*df.columns, *[
        (F.round(F.col("_margin") - F.col(f"_without_{name}"), 6) + 0.0).alias(f"effect_{name}") for name in cols])
