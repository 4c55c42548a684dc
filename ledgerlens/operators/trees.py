"""Scoring and exact Shapley attribution for tree ensembles stored as node tables.

A model is a table of nodes (tree, node, feature, threshold, children, the
side a NULL takes, leaf value, cover). Every leaf has a path: for each distinct
feature on it, the interval a value must fall in to follow the path, whether a
NULL follows it, and the product of cover fractions of the path's splits on
that feature.

With o_j = "the row satisfies feature j's conditions" and z_j that cover
product, a leaf of value v adds v * prod(o) to the margin, and gives feature i
the Shapley value of the game S -> v * prod_{j in S} o_j * prod_{j not in S} z_j,
which is v * (o_i - z_i) * sum_S |S|! (d - |S| - 1)! / d! * prod_S o * prod_rest z
(Lundberg, Erion and Lee, 2018). The leaves of a subtree depend on few splits:
those above it and its own. So their joint attribution is tabulated once for
every outcome of these splits, and attributing a row takes one lookup for each
subtree and feature, done per Arrow batch on the executors, with no shuffle.

Scoring alone does not need these tables: the node arrays of all trees are
walked together, one level per step, so a batch costs trees x depth lookups
per row rather than a test against every leaf's path.

Compiled tables grow with the model, never with the data, and the model's size
is checked before they are broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_MODEL_NODES = 5_000_000
MAX_PATH_FEATURES = 12
#: Leaves share a table when they depend on at most this many splits together.
SHARED_SPLITS = 8
#: A condition on a value: feature slot, the value must be > low and <= high, whether a NULL meets it.
Test = tuple[int, float, float, bool]


@dataclass
class CompiledModel:
    """Attribution tables and node arrays of one tree ensemble, broadcast to tasks."""

    name: str
    features: list[str]
    n_trees: int
    tables: list[tuple[list[Test], list[int], np.ndarray]]  # conditions, feature slots, attributions [slots, outcomes of the conditions]
    base_value: float
    node_feat: np.ndarray  # [N] feature slot tested at each node of all trees (0 at a leaf)
    node_thr: np.ndarray   # [N] threshold: a value at most this goes left
    node_left: np.ndarray  # [N] index of the left child; a leaf points to itself
    node_right: np.ndarray  # [N] index of the right child; a leaf points to itself
    node_miss: np.ndarray  # [N] whether a NULL goes left
    node_value: np.ndarray  # [N] leaf value, 0 at a split
    roots: np.ndarray      # [T] index of each tree's root
    walk_depth: int        # longest root-to-leaf path, in splits

    def to_plain(self) -> dict:
        """Plain dict of arrays and names, safe to broadcast to any Python worker."""
        return {k: getattr(self, k) for k in self.__dataclass_fields__}


def _pattern_shapley(z: np.ndarray, d: int) -> np.ndarray:
    """[L, 2^dmax, dmax] Shapley weights (before the leaf value) for leaves with d features."""
    L, dmax = z.shape
    P = 1 << dmax
    pats = ((np.arange(P)[:, None] >> np.arange(dmax)[None, :]) & 1).astype(float)  # [P, dmax]
    out = np.zeros((L, P, dmax))
    if d == 0:
        return out
    w = np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])
    o = np.broadcast_to(pats[None, :, :d], (L, P, d))
    zz = np.broadcast_to(z[:, None, :d], (L, P, d))
    for i in range(d):
        # Polynomial in t of prod_{j != i} (o_j t + z_j): coefficient s sums |S| = s subsets.
        coef = np.zeros((L, P, d))
        coef[:, :, 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            shifted = np.zeros_like(coef)
            shifted[:, :, 1:] = coef[:, :, :-1] * o[:, :, j:j + 1]
            coef = coef * zz[:, :, j:j + 1] + shifted
        out[:, :, i] = (o[:, :, i] - zz[:, :, i]) * (coef @ w)
    return out


def _present(v) -> bool:
    return v is not None and not pd.isna(v)


def _routes(r, by_id: dict, slot: dict, name: str) -> bool:
    """Whether a node is a split that can route rows.

    A node with a leaf value and no left child is a leaf. Any other node is a
    split when its feature, threshold and both children (present in its tree)
    are known; a node short of that cannot route, so a row stops there and it
    counts as a leaf (see ``_leaf_value``). A known feature outside the model's
    feature set is an error: the model does not belong to that set.
    """
    if _present(r.leaf_value) and not _present(r.left_child):
        return False
    if not (_present(r.feature) and _present(r.threshold) and _present(r.left_child)
            and _present(r.right_child)):
        return False
    if r.feature not in slot:
        raise ValueError(f"model {name} splits on {r.feature!r}, not a feature of its set")
    return int(r.left_child) in by_id and int(r.right_child) in by_id


def _leaf_value(r) -> float:
    """Value a row collects where it stops: the leaf value, 0 when the node has none."""
    return float(r.leaf_value) if _present(r.leaf_value) else 0.0


def _missing_left(r) -> bool:
    """Side a NULL value takes at a split; with no recorded side it goes right."""
    return bool(r.missing_left) if _present(r.missing_left) else False


def _attribution_tables(leaves: list, phi: np.ndarray, walk: dict) -> list[tuple[list[Test], list[int], np.ndarray]]:
    """Adds up the leaves' attributions [leaves, patterns of path features, path features] by group of leaves and outcome of their splits."""
    groups, tables = {}, []
    for k, (_, conds, _, group) in enumerate(leaves):
        if conds:
            groups.setdefault(("leaf", k) if group is None else group, []).append(k)
    for group, members in groups.items():
        if isinstance(group, tuple):
            tests = [(f, lo, hi, null_ok) for f, (lo, hi, null_ok, _) in sorted(leaves[members[0]][1].items())]
        else:
            splits = list(dict.fromkeys(node for k in members for node, _, _ in leaves[k][2]))
            tests = [(walk["feat"][node], -np.inf, walk["thr"][node], walk["miss"][node]) for node in splits]
        outcomes = np.arange(1 << len(tests))
        met = (outcomes >> np.arange(len(tests))[:, None] & 1).astype(bool)
        slots = sorted({f for k in members for f in leaves[k][1]})
        table = np.zeros((len(slots), len(outcomes)))
        for k in members:
            _, conds, steps, _ = leaves[k]
            pattern = outcomes
            if not isinstance(group, tuple):
                follows = {f: np.ones(len(outcomes), bool) for f in sorted(conds)}
                for node, go_left, f in steps:
                    follows[f] &= met[splits.index(node)] == go_left
                pattern = sum(ok.astype(np.int64) << j for j, ok in enumerate(follows.values()))
            for j, f in enumerate(sorted(conds)):
                table[slots.index(f)] += phi[k, pattern, j]
        tables.append((tests, slots, table))
    return tables


def compile_model(nodes: pd.DataFrame, features: list[str], name: str = "") -> CompiledModel:
    """Compiles one model's node rows (pandas, bounded by model size) into attribution tables and node arrays."""
    slot = {f: k for k, f in enumerate(features)}
    leaves = []
    n_trees = 0
    # Flat node arrays of all trees, for walking rows down the trees.
    walk = {"feat": [], "thr": [], "left": [], "right": [], "miss": [], "value": []}
    roots = []
    walk_depth = 0
    for tree_no, tree in nodes.groupby("tree"):
        n_trees += 1
        by_id = {int(r.node): r for r in tree.itertuples(index=False)}
        if 0 not in by_id:
            raise ValueError(f"model {name}: tree {tree_no} has no root node 0")
        at = {nid: len(walk["feat"]) + k for k, nid in enumerate(by_id)}
        splits = {nid for nid, r in by_id.items() if _routes(r, by_id, slot, name)}
        for nid, r in by_id.items():
            leaf = nid not in splits
            walk["feat"].append(slot[r.feature] if not leaf else 0)
            walk["thr"].append(float(r.threshold) if not leaf else np.inf)
            walk["left"].append(at[int(r.left_child)] if not leaf else at[nid])
            walk["right"].append(at[int(r.right_child)] if not leaf else at[nid])
            walk["miss"].append(_missing_left(r) if not leaf else False)
            walk["value"].append(_leaf_value(r) if leaf else 0.0)
        roots.append(at[0])
        seen, own = set(), []
        below = dict.fromkeys(at.values(), 0)  # splits in the subtree of each node
        stack = [(0, {}, ())]
        while stack:
            nid, conds, steps = stack.pop()
            if nid in seen:
                raise ValueError(f"model {name}: tree {tree_no} reaches node {nid} twice")
            seen.add(nid)
            r = by_id[nid]
            if nid not in splits:
                own.append((_leaf_value(r), conds, steps))
                walk_depth = max(walk_depth, len(steps))
                continue
            for node in (at[nid], *(node for node, _, _ in steps)):
                below[node] += 1
            f = slot[r.feature]
            t = float(r.threshold)
            miss_left = _missing_left(r)
            for child, go_left in ((int(r.left_child), True), (int(r.right_child), False)):
                c = dict(conds)
                lo, hi, nullok, z = c.get(f, (-np.inf, np.inf, True, 1.0))
                if go_left:
                    hi = min(hi, t)
                else:
                    lo = max(lo, t)
                nullok = nullok and (miss_left == go_left)
                frac = float(by_id[child].cover) / float(r.cover) if float(r.cover) > 0 else 0.0
                c[f] = (lo, hi, nullok, z * frac)
                stack.append((child, c, steps + ((at[nid], go_left, f),)))
        # A leaf belongs to the largest subtree around it that depends on few enough splits, if there is one.
        leaves += [(*leaf, next((node for above, (node, _, _) in enumerate(leaf[2]) if above + below[node] <= SHARED_SPLITS), None)) for leaf in own]
    dmax = max([len(c) for _, c, *_ in leaves] + [1])
    if dmax > MAX_PATH_FEATURES:
        raise ValueError(f"model {name}: a path tests {dmax} distinct features; limit {MAX_PATH_FEATURES}")
    value, dlen = np.array([leaf[0] for leaf in leaves]), np.array([len(leaf[1]) for leaf in leaves], dtype=np.int64)
    z = np.ones((len(leaves), dmax))
    for k, (_, conds, *_) in enumerate(leaves):
        z[k, :len(conds)] = [share for _, (*_, share) in sorted(conds.items())]
    phi = np.zeros((len(leaves), 1 << dmax, dmax))
    for d in np.unique(dlen):
        idx = np.where(dlen == d)[0]
        phi[idx] = _pattern_shapley(z[idx], int(d))
    phi *= value[:, None, None]
    return CompiledModel(name, list(features), n_trees, _attribution_tables(leaves, phi, walk), float(np.sum(value * np.prod(z, axis=1))),
                         np.array(walk["feat"], dtype=np.int64), np.array(walk["thr"], dtype=float),
                         np.array(walk["left"], dtype=np.int64), np.array(walk["right"], dtype=np.int64),
                         np.array(walk["miss"], dtype=bool), np.array(walk["value"], dtype=float),
                         np.array(roots, dtype=np.int64), int(walk_depth))


def compile_walk(nodes: pd.DataFrame, features: list[str], name: str = "") -> CompiledModel:
    """Compiles trees for scoring alone; each tree's nodes are complete and numbered from 0 without gaps."""
    nodes = nodes.sort_values(["tree", "node"])
    roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
    own = np.arange(len(nodes))
    start = own - nodes["node"].to_numpy()
    leaf = nodes["left_child"].isna().to_numpy()
    left, right = (np.where(leaf, own, start + nodes[c].fillna(0).to_numpy(np.int64)) for c in ("left_child", "right_child"))
    feat = pd.Index(features).get_indexer(nodes["feature"])
    if (feat[~leaf] < 0).any():
        raise ValueError(f"model {name} splits on a feature that is not of its set")
    depth, level = 0, roots[~leaf[roots]]
    while len(level):
        level = np.concatenate([left[level], right[level]])
        depth, level = depth + 1, level[~leaf[level]]
    return CompiledModel(name, list(features), len(roots), [], float("nan"),
                         np.where(leaf, 0, feat), nodes["threshold"].fillna(np.inf).to_numpy(float), left, right,
                         nodes["missing_left"].eq(True).to_numpy(bool), nodes["leaf_value"].fillna(0.0).to_numpy(float),
                         roots, depth)


def margins(model: CompiledModel, X: np.ndarray) -> np.ndarray:
    """[B] sum of the leaf values reached in every tree: all trees walked a level at a time, by the rows that are not at a leaf yet."""
    n_trees = max(1, len(model.roots))
    chunk = max(1, 2_000_000 // n_trees)
    out = np.empty(X.shape[0])
    for s in range(0, X.shape[0], chunk):
        x = X[s:s + chunk]
        # Tree by tree, so that neighbouring steps read the same nodes.
        at = np.repeat(model.roots, len(x))
        moving, rows = np.arange(len(at)), np.tile(np.arange(len(x)), len(model.roots))
        for _ in range(model.walk_depth):
            here = at[moving]
            v = x[rows, model.node_feat[here]]
            go_left = np.where(np.isnan(v), model.node_miss[here], v <= model.node_thr[here])
            to = np.where(go_left, model.node_left[here], model.node_right[here])
            at[moving] = to
            on = model.node_left[to] != to
            moving, rows = moving[on], rows[on]
        reached = model.node_value[at].reshape(len(model.roots), len(x))
        out[s:s + chunk] = np.ascontiguousarray(reached.T).sum(axis=1)
    return out


def attributions(model: CompiledModel, X: np.ndarray, chunk: int = 8192) -> np.ndarray:
    """[B, m] exact path-dependent Shapley values of the margin."""
    out = np.empty((X.shape[0], len(model.features)))
    for s in range(0, X.shape[0], chunk):
        x = np.ascontiguousarray(X[s:s + chunk].T)
        missing, found = np.isnan(x), np.zeros(x.shape)
        some_missing = missing.any(axis=1)
        for tests, slots, table in model.tables:
            outcome = np.zeros(x.shape[1], np.uint16)
            for bit, (f, lo, hi, null_ok) in enumerate(tests):
                met = x[f] <= hi
                if lo > -np.inf:
                    met &= x[f] > lo
                if null_ok and some_missing[f]:
                    met |= missing[f]
                outcome |= met.astype(np.uint16) << bit
            outcome = outcome.astype(np.intp)
            for slot, by_outcome in zip(slots, table):
                found[slot] += by_outcome[outcome]
        out[s:s + chunk] = found.T
    return out


def load_models(tree_nodes: DataFrame, features_by_model: dict[str, list[str]]) -> dict[str, CompiledModel]:
    """Gathers and compiles the named models; their size is checked first."""
    names = list(features_by_model)
    sel = tree_nodes.filter(F.col("model").isin(names))
    n = sel.count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"{n} tree nodes exceed the broadcast limit of {MAX_MODEL_NODES}")
    pdf = sel.toPandas()
    return {m: compile_model(pdf[pdf["model"] == m], features_by_model[m], m) for m in names}


def _matrix(pdf: pd.DataFrame, features) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=float, na_value=np.nan)


def score_rows(rows: DataFrame, model: CompiledModel, keep: list[str]) -> DataFrame:
    """Adds margin and score = sigmoid(margin) to every row; one Arrow batch at a time."""
    bc = rows.sparkSession.sparkContext.broadcast(model.to_plain())
    feats = model.features
    schema = T.StructType([rows.schema[c] for c in keep]
                          + [T.StructField("margin", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def fn(batches):
        mdl = CompiledModel(**bc.value)
        for pdf in batches:
            mg = margins(mdl, _matrix(pdf, feats))
            out = pdf[keep].copy()
            out["margin"] = mg
            out["score"] = 1.0 / (1.0 + np.exp(-mg))
            yield out

    return rows.select(*dict.fromkeys([*keep, *feats])).mapInPandas(fn, schema)


def score_models(rows: DataFrame, models: dict[str, CompiledModel], keep: list[str]) -> DataFrame:
    """One row per model and input row, with model, the kept columns, margin and score; the rows are read once for all models."""
    bc = rows.sparkSession.sparkContext.broadcast({name: m.to_plain() for name, m in models.items()})
    feats = list(dict.fromkeys(f for m in models.values() for f in m.features))
    schema = T.StructType([T.StructField("model", T.StringType())] + [rows.schema[c] for c in keep]
                          + [T.StructField("margin", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def fn(batches):
        loaded = {name: CompiledModel(**plain) for name, plain in bc.value.items()}
        for pdf in batches:
            for name, mdl in loaded.items():
                out = pdf[keep].copy()
                out.insert(0, "model", name)
                out["margin"] = margins(mdl, _matrix(pdf, mdl.features))
                out["score"] = 1.0 / (1.0 + np.exp(-out["margin"]))
                yield out

    return rows.select(*dict.fromkeys([*keep, *feats])).mapInPandas(fn, schema)


def attribute_rows(rows: DataFrame, model: CompiledModel, keep: list[str]) -> DataFrame:
    """Adds margin and shap (array in feature slot order) to every row."""
    bc = rows.sparkSession.sparkContext.broadcast(model.to_plain())
    feats = model.features
    schema = T.StructType([rows.schema[c] for c in keep]
                          + [T.StructField("values", T.ArrayType(T.DoubleType())),
                             T.StructField("margin", T.DoubleType()),
                             T.StructField("shap", T.ArrayType(T.DoubleType()))])

    def fn(batches):
        mdl = CompiledModel(**bc.value)
        for pdf in batches:
            X = _matrix(pdf, feats)
            att = attributions(mdl, X)
            out = pdf[keep].copy()
            out["values"] = list(np.where(np.isnan(X), None, X).astype(object)) if np.isnan(X).any() else list(X)
            out["margin"] = margins(mdl, X)
            out["shap"] = list(att)
            yield out

    return rows.select(*dict.fromkeys([*keep, *feats])).mapInPandas(fn, schema)


def long_attributions(attributed: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, feature): value and shap, from the slot-ordered arrays."""
    names = F.array(*[F.lit(f) for f in features])
    z = F.arrays_zip(names.alias("feature"), F.col("values").alias("value"), F.col("shap").alias("shap"))
    return (attributed.select(*keep, F.explode(z).alias("a"))
            .select(*keep, F.col("a.feature").alias("feature"), F.col("a.value").alias("value"),
                    F.col("a.shap").alias("shap")))


def base_values(tree_nodes: DataFrame, max_depth: int = 64) -> DataFrame:
    """(model, trees, base_value, base_score): the expected margin over the training cover.

    Per tree, every node where rows stop (a leaf, or a node that cannot route,
    as in ``_routes``) and that rows can reach from the root adds its value
    times the product of the cover shares along its path; trees are summed.
    The walk goes one level per step from the roots; a model table is small
    (its size is checked before scoring), so each level is a small join.
    """
    k = ["model", "tree"]
    nodes = tree_nodes.select(*k, "node", "feature", "threshold", "left_child", "right_child",
                              "leaf_value", "cover")
    leaf_row = F.col("leaf_value").isNotNull() & F.col("left_child").isNull()
    complete = (F.col("feature").isNotNull() & F.col("threshold").isNotNull()
                & F.col("left_child").isNotNull() & F.col("right_child").isNotNull())
    present = nodes.select(*k, F.col("node").alias("child"), F.col("cover").alias("child_cover"))
    edges = (nodes.filter(~leaf_row & complete)
             .select(*k, F.col("node").alias("parent"), F.col("cover").alias("parent_cover"),
                     F.explode(F.array("left_child", "right_child")).alias("child"))
             .join(present, [*k, "child"]))
    routing = edges.groupBy(*k, "parent").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 2)
    steps = (edges.join(routing.select(*k, "parent"), [*k, "parent"], "left_semi")
             .select(*k, "parent", "child",
                     F.when(F.col("parent_cover") > 0, F.col("child_cover") / F.col("parent_cover"))
                     .otherwise(F.lit(0.0)).alias("share"))).persist()
    values = nodes.select(*k, "node", F.coalesce("leaf_value", F.lit(0.0)).alias("value"))
    frontier = nodes.filter(F.col("node") == 0).select(*k, "node", F.lit(1.0).alias("weight")).persist()
    kept = [frontier, steps]
    stopped = None
    try:
        for _ in range(max_depth + 1):
            here = (frontier.join(steps.select(*k, F.col("parent").alias("node")).distinct(),
                                  [*k, "node"], "left_anti")
                    .join(values, [*k, "node"]).select(*k, (F.col("weight") * F.col("value")).alias("e")))
            stopped = here if stopped is None else stopped.unionByName(here)
            frontier = (frontier.join(steps.withColumnRenamed("parent", "node"), [*k, "node"])
                        .select(*k, F.col("child").alias("node"),
                                (F.col("weight") * F.col("share")).alias("weight"))).persist()
            kept.append(frontier)
            if frontier.isEmpty():
                break
        else:
            raise ValueError(f"a tree is deeper than {max_depth} levels or is not a tree")
        per_tree = stopped.groupBy(*k).agg(F.sum("e").alias("e"))
        trees = nodes.select(*k).distinct()
        out = (trees.join(per_tree, k, "left")
               .groupBy("model").agg(F.count(F.lit(1)).alias("trees"),
                                     F.coalesce(F.sum("e"), F.lit(0.0)).alias("base_value")))
        out = out.withColumn("base_score", 1.0 / (1.0 + F.exp(-F.col("base_value"))))
        # Written once to the shared folder, so the cached levels can be released.
        from ledgerlens.sources.tables import materialize
        return materialize(out.select("model", "trees", "base_value", "base_score"), "base_values")
    finally:
        for df in kept:
            df.unpersist()
