"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection; vectors near a border go to both sides.  Vectors are compared only
inside leaves, the links of all trees are united, and each is confirmed exactly.

A large group of near copies cannot be split.  Such a crowd is compared in blocks
spread over the cluster, which return how many links each vector has, not the links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.storage import stored

TREES = 6
SPILL = 0.04
LEAF = 256
CELL = 20_000
FITTED_VECTORS = 20_000
#: Crowds of up to this size are compared in one block; the number of blocks grows with the root of the size.
BLOCK = 500
CROWD_PARTS = 256


def _projection(width: int, *path: int) -> np.ndarray:
    """The random direction of a node, the same wherever it is asked for."""
    direction = np.random.default_rng(path).normal(size=width)
    return direction / np.linalg.norm(direction)


def split(along: np.ndarray, border: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Which rows go to the left and to the right of a border, or None if that does not pay.

    Two sides with more than 0.7 of the rows each hold more pairs than the whole.
    """
    left, right = along <= border + SPILL, along > border - SPILL
    return None if max(left.sum(), right.sum()) > 0.7 * len(along) else (left, right)


def fit_tree(sample: np.ndarray, depth: int, tree: int) -> dict[int, float]:
    """Borders of the nodes (1 is the root; 2n and 2n + 1 its children) of the first ``depth`` levels.

    Nodes that cannot be split have none.
    """
    borders, waiting = {}, [(1, sample)]
    while waiting:
        node, rows = waiting.pop()
        if node >= 2 ** depth or not len(rows):
            continue
        along = rows @ _projection(sample.shape[1], tree, node)
        border = float(np.median(along))
        if sides := split(along, border):
            borders[node] = border
            waiting += [(2 * node, rows[sides[0]]), (2 * node + 1, rows[sides[1]])]
    return borders


def cells(rows: np.ndarray, borders: dict[int, float], depth: int, tree: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and cell of every row; one near a border is in several cells."""
    at, node = np.arange(len(rows)), np.ones(len(rows), np.int64)
    for _ in range(depth):
        along, whole = np.zeros(len(at)), np.ones(len(at), bool)
        for n in np.unique(node):
            if int(n) in borders:
                own = node == n
                along[own], whole[own] = rows[at[own]] @ _projection(rows.shape[1], tree, int(n)) - borders[int(n)], False
        left, right = ~whole & (along <= SPILL), ~whole & (along > -SPILL)
        at = np.concatenate([at[whole], at[left], at[right]])
        node = np.concatenate([node[whole], 2 * node[left], 2 * node[right] + 1])
    return at, node


def leaves(rows: np.ndarray, seed: tuple[int, ...]):
    """Row numbers of every leaf below a cell; one of more than ``LEAF`` rows is a crowd that cannot be split."""
    waiting = [(np.arange(len(rows)), 1)]
    while waiting:
        at, node = waiting.pop()
        if len(at) <= LEAF:
            yield at
            continue
        along = rows[at] @ _projection(rows.shape[1], *seed, node)
        if sides := split(along, np.median(along)):
            waiting += [(at[sides[0]], 2 * node), (at[sides[1]], 2 * node + 1)]
        else:
            yield at


def near_pairs(rows: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """Pairs of row numbers in ``at`` with a cosine of ``least`` or more."""
    i, j = np.nonzero(rows[at] @ rows[at].T >= least)
    return np.stack([at[i], at[j]], 1)[i < j]


def _compare(least: float):
    """Links within the leaves of a cell (crowd 0), and the members of its crowds, linked with themselves."""
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        ids, tree, number = cell["id"].to_numpy(), int(cell["tree"].iloc[0]), int(cell["cell"].iloc[0])
        crowd = (number * TREES + tree) << 24
        if cell["part"].iloc[0] >= 0:
            return pd.DataFrame({"node": ids, "other": ids, "crowd": crowd})
        rows = np.stack(cell["unit"].to_list())
        pairs, crowds = [np.empty((0, 2), np.int64)], []
        for at in leaves(rows, (tree, number)):
            if len(at) <= LEAF:
                pairs.append(near_pairs(rows, at, least))
            else:
                crowds.append(pd.DataFrame({"node": ids[at], "other": ids[at], "crowd": crowd + len(crowds) + 1}))
        links = np.unique(np.sort(ids[np.concatenate(pairs)], 1), axis=0)
        return pd.concat([pd.DataFrame({"node": links[:, 1], "other": links[:, 0], "crowd": 0}), *crowds])
    return compare


def _count(least: float):
    """Links of each vector between two blocks of a crowd, and enough of these links to connect what they connect.

    Vectors that share several crowds are compared in the first of them.
    """
    def count(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies, units = group["id"].to_numpy(), group["copies"].to_numpy(np.float64), np.stack(group["unit"].to_list())
        crowd = group["crowd"].iloc[0]
        earlier = [[c for c in crowds if c < crowd] for crowds in group["crowds"]]
        names = {c: k for k, c in enumerate(sorted(set().union(*earlier)))}
        shared = np.zeros((len(ids), len(names)), np.float32)
        for row, crowds in zip(shared, earlier):
            row[[names[c] for c in crowds]] = 1
        near, links = np.zeros(len(ids)), []
        if not shared.all(0).any():
            first = (group["block"] == group["i"]).to_numpy()
            left, right = np.flatnonzero(first), np.arange(len(ids)) if first.all() else np.flatnonzero(~first)
            part = np.arange(len(ids))
            for start in range(0, len(left), LEAF):
                rows = left[start:start + LEAF]
                found = (units[rows] @ units[right].T >= least) & (shared[rows] @ shared[right].T == 0) & (rows[:, None] != right)
                near[rows] += found @ copies[right]
                if not first.all():
                    near[right] += copies[rows] @ found
                for row in np.flatnonzero((found & (part[rows][:, None] != part[right])).any(1)):
                    others = right[found[row]]
                    parts, at = np.unique(part[others], return_index=True)
                    links += [(ids[rows[row]], ids[o]) for o in others[at[parts != part[rows[row]]]]]
                    part[np.isin(part, parts)] = part[rows[row]]
        links = np.array(links, np.int64).reshape(-1, 2)
        return pd.concat([pd.DataFrame({"node": ids, "other": ids, "near": near.astype(np.int64)})[near > 0],
                          pd.DataFrame({"node": links[:, 0], "other": links[:, 1], "near": 0})])
    return count


def _count_crowds(distinct: DataFrame, seats: DataFrame, least: float) -> DataFrame:
    """``node, other, near``: links that connect the members of crowds, and how many each member has."""
    members = distinct.select("label", "id", "copies", "unit").join(seats.withColumnRenamed("node", "id"), "id")
    sizes = (distinct.select("label", F.col("id").alias("node")).join(seats, "node").select("label", F.explode("crowds").alias("crowd"))
             .groupBy("label", "crowd").agg(F.ceil(F.sqrt(F.count("*") / BLOCK)).cast("int").alias("blocks")))
    blocks = (members.withColumn("crowd", F.explode("crowds")).join(sizes, ["label", "crowd"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("i", F.least("block", "against")).withColumn("j", F.greatest("block", "against")))
    return blocks.groupBy("label", "crowd", "i", "j").applyInPandas(_count(least), "node long, other long, near long")


def fit_forests(distinct: DataFrame) -> dict[object, tuple[int, list[dict[int, float]]]]:
    """Depth and trees of every label with more than ``CELL`` vectors.

    Each label has trees of its own, since only its vectors are compared: borders between labels would not split them.  There is at
    most one such label per ``CELL`` vectors.
    """
    sizes = distinct.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > CELL)
    large = {r["label"]: r["n"] for r in sizes.collect()}
    if not large:
        return {}
    wanted = F.greatest(F.lit(FITTED_VECTORS) * F.col("n") / sum(large.values()), F.lit(float(LEAF)))
    drawn = distinct.join(F.broadcast(sizes), "label").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < wanted / F.col("n") * (1 << 30))
    sample = drawn.select("label", "unit").toArrow().combine_chunks()
    labels = np.array(sample["label"].to_pylist())
    units = sample["unit"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1) if len(labels) else np.empty((0, 1))
    depths = {label: int(np.ceil(np.log2(n / CELL))) for label, n in large.items()}
    return {label: (depth, [fit_tree(units[labels == label], depth, tree) for tree in range(TREES)]) for label, depth in depths.items()}


def place(distinct: DataFrame, forests: dict) -> DataFrame:
    """``label, tree, cell, part, id, unit``: every vector in its cells of every tree.

    Members of cells that could not be split are only listed, in parts and without their vectors; other cells have part -1.
    """
    def placed(frames):
        for frame in frames:
            for label, own in frame.groupby("label", dropna=False):
                depth, trees = forests.get(label, (0, [{}] * TREES))
                units = np.stack(own["unit"].to_list())
                for tree, borders in enumerate(trees):
                    at, cell = cells(units, borders, depth, tree)
                    crowded = cell < 2 ** depth
                    rows = own.iloc[at].assign(tree=tree, cell=cell, part=np.where(crowded, at % CROWD_PARTS, -1))
                    rows["unit"] = rows["unit"].where(~crowded, None)
                    yield rows[["label", "tree", "cell", "part", "id", "unit"]]

    rows = distinct.select("label", "id", "unit")
    return rows.mapInPandas(placed, f"label {dict(rows.dtypes)['label']}, tree int, cell long, part int, id long, unit array<double>")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group them.

    Returns ``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.  Null and
    zero vectors, those with null or non-finite components, and rows without a label are linked with nothing.
    Equal vectors are compared once and count as linked with each other.  Other columns are ignored; an empty table
    gives an empty result.

    The first levels of the trees are fitted to about 20,000 vectors in all, but to at least 256 of each large label; every
    vector is placed in every tree of its label.
    """
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = rows.where(F.col("label").isNotNull() & finite).withColumn("length", length).where("length > 0")
    distinct = stored(usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("length").alias("length"))
                      .select("label", "v", "id", "copies", F.transform("v", lambda x: x / F.col("length")).alias("unit")))
    placed = place(distinct, fit_forests(distinct))
    found = stored(placed.groupBy("label", "tree", "cell", "part").applyInPandas(_compare(least), "node long, other long, crowd long").distinct())
    seats = stored(found.where("crowd <> 0").groupBy("node").agg(F.collect_set("crowd").alias("crowds")))
    counted = stored(_count_crowds(distinct, seats, least))
    # Links between members of one crowd are counted there.
    links = stored(found.where("crowd = 0").join(seats, "node", "left")
                   .join(seats.select(F.col("node").alias("other"), F.col("crowds").alias("others")), "other", "left")
                   .where(~F.coalesce(F.arrays_overlap("crowds", "others"), F.lit(False))).select("node", "other"))
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    linked = (both.join(distinct.select(F.col("id").alias("other"), "copies"), "other").select("node", F.col("copies").alias("near"))
              .unionByName(counted.select("node", "near")).groupBy("node").agg(F.sum("near").alias("near")))
    groups = connected_components(links.unionByName(counted.select("node", "other")))
    facts = (distinct.select("label", "v", "id", "copies").join(linked.withColumnRenamed("node", "id"), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "v", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    result = rows.join(facts, ["label", "v"], "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
