"""Near-duplicate embeddings: spherical k-means cells, cosines in blocks inside each cell.

Centres are fitted on a bounded sample; every vector is then assigned. Its
nearest centre is its home cell. A vector near a cell border also visits the
lower-numbered cells whose members may lie within the wanted angle, so pairs
across a border meet once, in the lower-numbered home cell of the two.

For unit vectors x at home in cell p and y at home in cell q with angle t
between them, y.q - y.p <= sin(t) * |q - p|. `reach` scales that bound: 1
visits every cell that could hold a partner, less leaves out partners whose
difference points almost straight across the border. That is common if vectors
vary along few directions and very rare along many, where the full bound would
send every vector to most cells. So `reach` follows from the number of
directions that the sample varies along.

Identical vectors are compared once and counted. Cells with more than
`BLOCK_VALUES` numbers are compared as pairs of blocks, so no task holds a whole cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.links import component_roots, smallest_reachable
from clickpath.session import materialize

SAMPLE_ROWS = 20_000
BLOCK_VALUES = 2 ** 21
LEAST_REACH = 0.5


def is_finite(vector: str) -> Column:
    """True for a vector without NULL or non-finite components."""
    return F.coalesce(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


def _unit(rows) -> np.ndarray:
    x = np.array([np.asarray(r, np.float64) for r in rows])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors; an emptied cell takes a random vector."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        centres = vectors[rng.choice(len(vectors), len(centres))]
        sums = np.add.reduceat(vectors[order], starts)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[filled] = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres[filled])
    return centres


def fitting_reach(vectors: np.ndarray) -> float:
    """Part of the full bound that leaves out next to nothing: all of it up to nine directions, less with more.

    A random direction among `d` has a part of about 1 / sqrt(d) along a given one; three times that is hardly ever exceeded.
    """
    spread = np.linalg.eigvalsh(np.atleast_2d(np.cov(vectors, rowvar=False))) if len(vectors) > 1 else np.zeros(1)
    directions = spread.sum() ** 2 / (spread ** 2).sum() if spread.any() else 1
    return float(np.clip(3 / np.sqrt(directions), LEAST_REACH, 1))


def cells_of(vectors: np.ndarray, centres: np.ndarray, min_cosine: float, reach: float) -> list[list[int]]:
    """Home cell of each unit vector, followed by the lower-numbered cells it visits."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    slack = reach * np.sqrt(max(0.0, 1 - min_cosine ** 2)) * apart[home]
    visits = (near[np.arange(len(near)), home][:, None] - near <= slack) & (np.arange(len(centres)) < home[:, None])
    return [[int(h), *np.flatnonzero(v).tolist()] for h, v in zip(home, visits)]


def _compare(part: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Link counts and component roots of one pair of blocks (i, j) of one cell."""
    x, ids, copies = _unit(part["vector"]), part["id"].to_numpy(), part["copies"].to_numpy()
    home, own = part["home"].to_numpy(), part["own"].to_numpy()
    within = part["i"].iloc[0] == part["j"].iloc[0]
    links, roots = np.zeros(len(part), np.int64), None
    homes = np.flatnonzero(home)
    for at in range(0, len(homes), 512):
        rows = homes[at:at + 512]
        close = x[rows] @ x.T >= min_cosine
        # Two residents of the cell are compared once; residents and visitors in every pair of their blocks.
        close &= (~home | (rows[:, None] < np.arange(len(part)))) if within else (own[rows][:, None] != own)
        if not within:
            close &= ~home | (own[rows][:, None] < own)
        a, b = np.nonzero(close)
        links[rows] += close @ copies
        links += copies[rows] @ close
        roots = component_roots(len(part), rows[a], b, roots)
    if roots is None:
        roots = np.arange(len(part))
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[roots[found]]})


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = 0.9, reach: float | None = None, cells: int | None = None) -> DataFrame:
    """(id, n_links, component_id, kept) for every row: links are pairs found with cosine >= `min_cosine`.

    `component_id` is the smallest id reachable over links, `kept` marks the row that has it. Vectors that are
    NULL, zero, or hold NULL or non-finite components link with nothing, and neither do rows without an id. Only vectors
    of equal length are compared. Repeated rows are separate, linked rows. Other columns are not read.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = is_finite("vector") & F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
    common = rows.where(usable).select(F.mode(F.size("vector"), True).alias("size")).first()["size"]
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialize(rows.where("vector is not null").groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    n = distinct.count()
    if not n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    # At most SAMPLE_ROWS vectors come to the driver, and at most SAMPLE_ROWS / 10 centres go back.
    fitted = F.size("vector") == F.lit(common)
    sample = _unit(distinct.where(fitted).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()["vector"])
    centres = fit_centres(sample, cells or max(1, min(int(n ** 0.5 / 2), SAMPLE_ROWS // 10)))
    reach = fitting_reach(sample) if reach is None else reach
    shared = df.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("array<int>")
    def cells_udf(vectors: pd.Series) -> pd.Series:
        return pd.Series([c for at in range(0, len(vectors), 1024)
                          for c in cells_of(_unit(vectors.iloc[at:at + 1024]), shared.value, min_cosine, reach)])

    # Zeros at its end change no angle, so a shorter vector finds its cells too. Longer ones share one cell per length.
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(common) - F.size("vector")))
    in_cells = distinct.where(F.size("vector") <= F.lit(common)).select("*", cells_udf(padded).alias("cells"))
    longer = distinct.where(F.size("vector") > F.lit(common)).select("*", F.array(F.lit(0)).alias("cells"))
    placed = in_cells.union(longer).select("id", "vector", "copies", F.size("vector").alias("size"),
                                           F.posexplode("cells").alias("pos", "cell"))
    sizes = (placed.groupBy("size", "cell")
             .agg(F.ceil(F.count(F.lit(1)) * F.col("size") / BLOCK_VALUES).cast("int").alias("blocks")))
    placed = (placed.join(sizes, ["size", "cell"])
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "vector", "copies", "size", "cell", "own", (F.col("pos") == 0).alias("home"),
                      F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    found = materialize(placed.groupBy("size", "cell", "i", "j")
                        .applyInPandas(lambda part: _compare(part, min_cosine), "id long, links long, root long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = smallest_reachable(distinct.select("id", "vector", "copies"),
                               found.select(F.col("id").alias("a"), F.col("root").alias("b")), "id", "component_id")
    nodes = nodes.join(counts, "id", "left").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = rows.join(nodes, "vector", "left")
    component = F.coalesce("component_id", "id")
    return linked.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
