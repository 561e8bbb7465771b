"""Links between vectors of high cosine, found by a subspace pigeonhole join.

Unit vectors of cosine c are sqrt(2 - 2c) apart. Their coordinates are rotated
and split into blocks; two vectors within that distance are, in one block at
least, within the block's share of the squared distance. So each block is
joined by range on its own: a grid over a few coordinates brings the vectors
that can be near in this block into one cell. A pair is judged by its full
cosine in the first block where it keeps to the share, and nowhere else, so
links are counted without ever being listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components
from vitrina.session import cut_lineage

BLOCKS = 4
GRID_COORDINATES = 2
CELL_WIDTHS = 4.0  # width of a cell in radii of a block's range
CELL_ROWS = 20_000
TILE = 512


def rotation(size: int) -> np.ndarray:
    """A fixed orthogonal matrix, so that every worker rotates alike."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def block_bounds(size: int) -> list[tuple[int, int]]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return list(zip(edges[:-1].tolist(), edges[1:].tolist()))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # against overflow of the squares
    scaled = vectors / largest
    return scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True))


def cells_of(rows: Iterator[pd.DataFrame], budget: float) -> Iterator[pd.DataFrame]:
    """A row for each cell that a vector's range reaches in each block; ``own`` marks the cell it lies in."""
    for batch in rows:
        batch = batch.astype({"label": object})
        for size, part in batch.groupby(batch["vector"].map(len)):
            turned = unit(np.stack(part["vector"].to_numpy()).astype(float)) @ rotation(size)
            for block, (start, stop) in enumerate(block_bounds(size)):
                radius = np.sqrt(budget * (stop - start) / size)
                places = turned[:, start:min(stop, start + GRID_COORDINATES)] / (radius * CELL_WIDTHS)
                own, reach = np.floor(places), 1 / CELL_WIDTHS
                low, high = np.floor(places - reach), np.floor(places + reach)
                for corner in np.ndindex(*[2] * places.shape[1]):
                    cell = np.where(corner, high, low)
                    new = ~((np.array(corner) == 1) & (high == low)).any(1)  # each cell once
                    found = part[new]
                    names = [f"{size}/{block}/" + ",".join(map(str, c)) for c in cell[new].astype(int).tolist()]
                    yield found.assign(cell=np.array(names, object), own=(cell == own).all(1)[new])


def links_in_cell(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(id, n_links, peer): for each vector at home here the links that this cell judges, and ties that join what is linked."""
    ids, weights = rows["id"].to_numpy(), rows["weight"].to_numpy()
    plain = unit(np.stack(rows["vector"].to_numpy()).astype(float))
    size, block = plain.shape[1], int(rows["cell"].iloc[0].split("/")[1])
    turned = plain @ rotation(size)
    budget = 2 - 2 * cosine
    homes, guests = np.flatnonzero(rows["home"].to_numpy()), np.flatnonzero(rows["guest"].to_numpy())
    group = np.arange(len(rows))  # of linked rows seen so far
    counts = np.zeros(len(rows), np.int64)
    for first in range(0, len(homes), TILE):
        here = homes[first:first + TILE]
        linked = plain[here] @ plain[guests].T >= cosine
        linked &= ids[here][:, None] != ids[guests]
        some = linked.any(1)
        here, linked = here[some], linked[some]
        if not len(here):
            continue
        for b, (start, stop) in enumerate(block_bounds(size)[:block + 1]):
            x, y = turned[here, start:stop], turned[guests, start:stop]
            apart = (x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T
            near = np.round(apart, 12) <= round(budget * (stop - start) / size + 1e-9, 12)
            linked &= near if b == block else ~near
        counts[here] += linked @ weights[guests]
        for row, to in zip(here, linked):
            joined = np.unique(group[np.append(guests[to], row)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    told = (counts > 0) | (group != np.arange(len(rows)))
    return pd.DataFrame({"id": ids[told], "n_links": counts[told], "peer": ids[group[told]]})


def near_vectors(vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    Vectors link when their labels are equal and their cosine is ``cosine`` or
    more. ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest id that links reach, and a row is ``kept`` if that is its
    own. Vectors that are null, empty, zero or hold a null or non-finite
    component, and rows with a null label, link with nothing, nor do vectors of
    different lengths. Equal vectors are compared as one and weigh as many.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    rows = rows.withColumn("vector", F.when(usable & F.col("label").isNotNull() & F.col("id").isNotNull(), F.col("vector")))
    classes = cut_lineage(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vectors")

    kind = dict(classes.dtypes)["vector"]
    held = classes.select("id", "label", "weight", "vector").mapInPandas(
        lambda batches: cells_of(batches, 2 - 2 * cosine), f"id long, label string, weight long, vector {kind}, cell string, own boolean")
    # A cell with many vectors is dealt out to tasks that each compare one share of them with another.
    crowded = held.groupBy("label", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("shares")).where("shares > 1")
    share = F.pmod(F.xxhash64("id"), F.col("shares")).cast("int")
    every = F.sequence(F.lit(0), F.col("shares") - 1)
    met = (
        held.join(crowded, ["label", "cell"], "left").fillna(1, ["shares"]).withColumn("share", share)
        .withColumn("i", F.explode(every)).withColumn("j", F.explode(every))
        .withColumn("home", F.col("own") & (F.col("i") == F.col("share"))).withColumn("guest", F.col("j") == F.col("share"))
        .where("home or guest").select("id", "weight", "vector", "label", "cell", "i", "j", "home", "guest")
    )
    links = cut_lineage(met.groupBy("label", "cell", "i", "j").applyInPandas(
        lambda group: links_in_cell(group, cosine), "id long, n_links long, peer long"), "links")

    counted = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    reached = connected_components(links, "id", "peer")
    by_class = (
        classes.join(counted, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    own = rows.join(by_class, ["label", "vector"], "left")
    return own.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
                      F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))
