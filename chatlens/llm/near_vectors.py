"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest known neighbours.  Random projections give
the first lists; then, in rounds, the neighbours of each vector are compared with
one another, since neighbours of a neighbour are likely neighbours.  An exact count
for a small sample of vectors audits the result after each round.  Neighbours at or
above the threshold are links.  Where a whole list is linked, there may be more
links than the list can hold: such vectors are compared with those of all other
groups within reach, and the list is enlarged to the vector's whole component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.graph import components, cut_lineage
from chatlens.sources.tables import table_path

NEIGHBOURS = 8
PROJECTIONS = 10
#: Vectors that are compared at once, so that a task's memory does not grow with a group.
BLOCK = 512
ROUNDS = 4
AUDITED = 200
ENOUGH_RECALL = 0.999

_EDGE = "u long, v long, cosine double"


def _runs(batches: Iterator[pa.RecordBatch], most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows where ``key`` changes, and after ``most`` rows of one key."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        batch = batch if held is None else pa.concat_batches([held, batch])
        key = batch["key"].to_numpy()
        edge = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), batch.num_rows]
        for low, high in zip(edge[:-2], edge[1:-1]):
            for at in range(low, high, most):
                yield batch.slice(at, min(most, high - at))
        last = edge[-2]
        while batch.num_rows - last > most:
            yield batch.slice(last, most)
            last += most
        held = batch.slice(last)
    if held is not None and held.num_rows:
        yield held


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _edges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    u, v, cosine = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v), pa.array(cosine)], names=["u", "v", "cosine"])


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a run, its nearest others there, if nearer than ``worst``."""
    parts, size = [], 0
    for run in _runs(batches):
        item = run["item"].to_numpy()
        if len(item) < 2:
            continue
        unit = _unit(run["vector"])
        cosine = unit @ unit.T
        cosine[item[:, None] == item[None, :]] = -2.0
        count = min(NEIGHBOURS, len(item) - 1)
        best = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        found = np.take_along_axis(cosine, best, axis=1)
        better = found > run["worst"].to_numpy()[:, None]
        parts.append((np.repeat(item, count)[better.ravel()], item[best][better], found[better]))
        size += len(parts[-1][0])
        if size > 100_000:
            yield _edges(parts)
            parts, size = [], 0
    if parts:
        yield _edges(parts)


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sides of 32 random planes a vector lies on, per projection, as a sortable number."""
    for batch in batches:
        size = batch["dims"].to_numpy()
        for dims in np.unique(size):
            own = batch.filter(pa.array(size == dims))
            unit = _unit(own["vector"])
            for table in range(PROJECTIONS):
                planes = np.random.default_rng((table, int(dims))).standard_normal((int(dims), 32))
                place = ((unit @ planes > 0) * (1 << np.arange(31, -1, -1, dtype=np.int64))).sum(axis=1)
                key = own["kind"].to_numpy() * PROJECTIONS + table
                columns = [pa.array(key), pa.array(place), own["item"], own["vector"], pa.array(np.full(len(unit), -1.5))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "place", "item", "vector", "worst"])


def _best(edges: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector; a vector has few rows, however many are near it."""
    order = Window.partitionBy("u").orderBy(F.desc("cosine"), "v")
    ranked = edges.groupBy("u", "v").agg(F.max("cosine").alias("cosine")).withColumn("rank", F.row_number().over(order))
    return cut_lineage(ranked.where(F.col("rank") <= NEIGHBOURS).drop("rank"))


def _refine(lists: DataFrame, items: DataFrame) -> DataFrame:
    """One round: compare the neighbours of each vector, in both directions, with one another."""
    worst = lists.groupBy(F.col("u").alias("item")).agg(F.min("cosine").alias("low"), F.count("*").alias("held"))
    known = F.when(F.col("held") >= NEIGHBOURS, F.col("low")).otherwise(-1.5)
    ready = items.join(worst, "item", "left").select("item", "vector", F.coalesce(known, F.lit(-1.5)).alias("worst"))
    around = lists.select(F.col("u").alias("key"), F.col("v").alias("item"))
    around = around.union(around.select("item", "key")).union(lists.select("u", "u")).distinct()
    near = around.join(ready, "item").repartition("key").sortWithinPartitions("key")
    fresh = near.select("key", "item", "vector", "worst").mapInArrow(_closest, _EDGE)
    return _best(lists.union(fresh))


def _exact_links(sample: list, least: float):
    """Links of a few vectors with all others."""
    by_kind: dict[int, list] = {}
    for row in sample:
        by_kind.setdefault(row["kind"], []).append(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, parts = batch["kind"].to_numpy(), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for own, rows in by_kind.items():
                some = batch.filter(pa.array(kind == own))
                if some.num_rows:
                    item = some["item"].to_numpy()
                    asked = np.array([row["item"] for row in rows])
                    cosine = _unit(pa.array([row["vector"] for row in rows])) @ _unit(some["vector"]).T
                    i, j = np.nonzero((cosine >= least) & (asked[:, None] != item[None, :]))
                    parts.append((asked[i], item[j], cosine[i, j]))
            yield _edges(parts)

    return run


def audited_recall(items: DataFrame, groups: DataFrame, least: float) -> float:
    """Share of the true links of ``AUDITED`` vectors, drawn by a hash, that lie within one component."""
    sample = items.orderBy(F.xxhash64("item", F.lit(3)), "item").limit(AUDITED).collect()
    true = items.select("item", "kind", "vector").mapInArrow(_exact_links(sample, least), _EDGE)
    named = true.join(groups.toDF("u", "group_u"), "u", "left").join(groups.toDF("v", "group_v"), "v", "left")
    found, total = named.agg(F.sum((F.col("group_u") == F.col("group_v")).cast("int")), F.count("*")).first()
    return (found or 0) / total if total else 1.0


def _angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Angle between each vector and the centre of its group."""
    for batch in batches:
        size = pc.list_value_length(batch["vector"]).to_numpy()
        for dims in np.unique(size):
            own = batch.filter(pa.array(size == dims))
            cosine = (_unit(own["vector"]) * _unit(own["centre"])).sum(axis=1)
            angle = pa.array(np.arccos(np.clip(cosine, -1, 1)))
            yield pa.RecordBatch.from_arrays([own["component_id"], angle], names=["component_id", "angle"])


def _within_reach(least: float):
    def compare(left, right):
        """Different items of two blocks that have linked vectors, or may have some within their radius."""
        import pandas as pd

        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        cosine = _unit(pa.array(left["vector"])) @ _unit(pa.array(right["vector"])).T
        reach = left["radius"].to_numpy()[:, None] + right["radius"].to_numpy()[None, :]
        # Angles are rounded, so groups get a little more room than their radius.
        wide = np.cos(np.minimum(reach + np.arccos(least) + 1e-6, np.pi))
        i, j = np.nonzero(cosine >= np.where(reach > 0, wide, least))
        return pd.DataFrame({"a": left["item"].to_numpy()[i], "b": right["item"].to_numpy()[j]}).query("a < b").drop_duplicates()

    return compare


def _across(members: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Compare the ``members`` (``part, item, vector, radius``) of paired parts ``x, y``, block against block."""
    sizes = members.groupBy("part").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("blocks"))
    sized = cut_lineage(pairs.join(sizes.toDF("x", "lefts"), "x").join(sizes.toDF("y", "rights"), "y"))
    own = lambda count: F.pmod(F.xxhash64("vector"), F.col(count)).cast("int")
    others = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rest, keys = ["item", "vector", "radius"], ["x", "y", "i", "j"]
    left = sized.join(members.withColumnRenamed("part", "x"), "x").select("x", "y", own("lefts").alias("i"), others("rights").alias("j"), *rest)
    right = sized.join(members.withColumnRenamed("part", "y"), "y").select("x", "y", others("lefts").alias("i"), own("rights").alias("j"), *rest)
    right = right.toDF(*right.columns)  # new column identities, as both sides come from one table
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_within_reach(least), "a long, b long")
    return cut_lineage(found.distinct())


def _join_full_groups(items: DataFrame, full_lists: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Add to ``groups`` the links between vectors of different groups whose lists are full.

    Any other link is on the list of one of its ends.  Groups are compared if their
    centres are near enough for a link between members.
    """
    full = full_lists.select(F.col("u").alias("item")).join(groups.toDF("item", "component_id"), "item")
    full = cut_lineage(full.join(items.select("item", "kind", "vector"), "item"))
    centres = full.groupBy("component_id", "kind").agg(F.min_by("vector", "item").alias("centre"))
    angles = full.join(centres.drop("kind"), "component_id").select("component_id", "vector", "centre")
    radius = angles.mapInArrow(_angles, "component_id long, angle double").groupBy("component_id").agg(F.max("angle").alias("radius"))
    balls = centres.join(radius, "component_id").select(F.col("kind").alias("part"), F.col("component_id").alias("item"), F.col("centre").alias("vector"), F.col("radius") + 1e-9)
    balls = cut_lineage(balls.toDF("part", "item", "vector", "radius"))
    near = _across(balls, balls.select(F.col("part").alias("x"), F.col("part").alias("y")).distinct(), least)
    if near.isEmpty():
        return groups
    members = full.select(F.col("component_id").alias("part"), F.col("component_id").alias("item"), "vector", F.lit(0.0).alias("radius"))
    links = _across(members, near.toDF("x", "y"), least)
    return groups if links.isEmpty() else cut_lineage(components(groups.toDF("a", "b").union(links)))


def _count_links(least: float):
    def count(left, right):
        """Linked rows of one block for each row of another; ``copies`` counts equal vectors."""
        import pandas as pd

        if not len(left) or not len(right):
            return pd.DataFrame({"item": [], "links": []})
        near = _unit(pa.array(left["vector"])) @ _unit(pa.array(right["vector"])).T >= least
        near &= left["item"].to_numpy()[:, None] != right["item"].to_numpy()[None, :]
        return pd.DataFrame({"item": left["item"], "links": near @ right["copies"].to_numpy()})

    return count


def _dense_links(members: DataFrame, least: float) -> DataFrame:
    """Number of links per vector within its component, block against block.

    ``members`` has ``item, vector, copies, component_id``.  A row goes to as many
    blocks as its component has, so no task holds more than two blocks.
    """
    sizes = members.groupBy("component_id").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component_id").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    left = dealt.select("component_id", F.col("own").alias("i"), others, "item", "vector").withColumnRenamed("other", "j")
    right = dealt.select("component_id", others, F.col("own").alias("j"), "item", "vector", "copies").withColumnRenamed("other", "i")
    right = right.toDF(*right.columns)  # new column identities, as both sides come from one table
    keys = ["component_id", "i", "j"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_count_links(least), "item long, links long")
    return pairs.groupBy("item").agg(F.sum("links").alias("links"))


def near_vector_groups(vectors: DataFrame, percent: int = 98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``percent`` hundredths.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked with it), ``component_id`` (the
    smallest vec_id reachable, itself included) and ``kept`` (whether that is its own).

    A vector that is null, empty or zero, or that has a null or non-finite component,
    links with nothing, as do rows with a null label or vec_id.  Vectors of different
    lengths are not compared.  Rows that repeat a vec_id are one vector if they are
    equal, and share a component in any case.
    """
    least = percent / 100
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    full = F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd & full, F.lit(False))
    kind = F.shiftright(F.xxhash64("label", F.size("vector")), 8)
    classes = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("item"), F.countDistinct("id").alias("copies"))
    items = cut_lineage(classes.select("item", kind.alias("kind"), F.size("vector").alias("dims"), "vector", "copies"))

    projected = items.mapInArrow(_projected, "key long, place long, item long, vector array<double>, worst double")
    dealt = projected.repartitionByRange("key", "place").sortWithinPartitions("key", "place")
    lists = _best(dealt.mapInArrow(_closest, _EDGE))
    for _ in range(ROUNDS):
        lists = _refine(lists, items)
        links = lists.where(F.col("cosine") >= least)
        groups = cut_lineage(components(links.select(F.col("u").alias("a"), F.col("v").alias("b"))))
        if audited_recall(items, groups, least) >= ENOUGH_RECALL:
            break

    full_lists = links.groupBy("u").agg(F.count("*").alias("n")).where(F.col("n") >= NEIGHBOURS)
    groups = _join_full_groups(items, full_lists, groups, least)
    dense = full_lists.join(groups.toDF("u", "component_id"), "u").select("component_id").distinct()
    dense = cut_lineage(groups.join(dense, "component_id"))
    members = items.select("item", "vector", "copies").join(dense.withColumnRenamed("id", "item"), "item")
    copies = items.select(F.col("item").alias("v"), "copies")
    both = links.select("u", "v").union(links.select("v", "u")).distinct()
    sparse = both.join(dense.select(F.col("id").alias("u")), "u", "left_anti").join(copies, "v")
    counts = sparse.groupBy(F.col("u").alias("item")).agg(F.sum("copies").alias("links")).union(_dense_links(members, least))

    named = items.select("item", "copies").join(counts, "item", "left").join(groups.toDF("item", "component_id"), "item", "left")
    named = named.select(
        "item",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "item").alias("component_id"),
    )
    owned = rows.where(usable).select("id", F.min("id").over(Window.partitionBy("label", "vector")).alias("item"))
    labelled = owned.join(named, "item").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    result = rows.select("id").join(labelled, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    return near_vector_groups(spark.read.parquet(table_path(folder, "embeddings")))
