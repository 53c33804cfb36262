"""Complete comparison of large buckets of similar texts, block against block.

A few comparisons per member join most of a large bucket.  What they leave apart is
compared here in full: every pair of members that are not yet in one component,
on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.graph import components, cut_lineage

#: Most texts and characters of one side that are compared at once, on average.
BLOCK_ROWS, BLOCK_CHARS = 512, 2 << 20
#: Shingles that are counted at once.
_COLUMNS = 4096

#: Names of all shingles of an array of texts, and where each text's begin.
Shingles = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def shared_shingles(values: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each text, and of those that texts ``left`` and ``right`` have in common."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    size = np.bincount(owner, minlength=len(first) - 1)
    _, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    several = holders[column] > 1
    column, owner = np.unique(column[several], return_inverse=True)[1], owner[several]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        at = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
        held = np.zeros((len(first) - 1, _COLUMNS), dtype=np.float32)
        held[owner[at], column[at] - low] = 1
        both += held[left] @ held[right].T
    # Shingles of one text only were left out.
    return size, np.where(left[:, None] == right[None, :], size[left][:, None], both.astype(np.int64))


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the links between rows and columns, which connect all that the links connect."""
    rows, columns = [], []
    open_rows, open_columns = near.any(axis=1), near.any(axis=0)
    while open_rows.any():
        start = int(open_rows.argmax())
        open_rows[start] = False
        waiting = [start]
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(near[row] & open_columns).tolist():
                open_columns[column] = False
                more = np.flatnonzero(near[:, column] & open_rows)
                open_rows[more] = False
                waiting += more.tolist()
                rows += [row, *more.tolist()]
                columns += [column] * (len(more) + 1)
    return np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)


def _compare(shingles: Shingles, percent: int):
    def compare(block: pa.Table) -> pa.Table:
        item, component, loose = (block[c].to_numpy() for c in ("id", "component", "loose"))
        left, right = np.flatnonzero(loose), np.flatnonzero(~loose)
        links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(left) and len(right):
            texts = pa.concat_arrays(block["text"].chunks).dictionary_encode()
            text = texts.indices.to_numpy()
            size, both = shared_shingles(*shingles(texts.dictionary), text[left], text[right])
            near = 100 * both >= percent * (size[text[left]][:, None] + size[text[right]][None, :] - both)
            links = spanning_links(near & (component[left][:, None] != component[right][None, :]))
        return pa.table({"a": item[left[links[0]]], "b": item[right[links[1]]]})

    return compare


def join_large_buckets(members: DataFrame, groups: DataFrame, texts: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """Add to ``groups`` all links of at least ``percent`` within buckets.

    ``members`` has the ``key`` and ``id`` of every member of the buckets, ``groups``
    the ``id, component_id`` of ids that are linked already, and ``texts`` the ``id``
    and ``text`` of all members.  Returns ``groups`` with the links that it lacked.

    Of each bucket, all members outside its largest component are compared with all
    members.  A row goes to as many blocks as the other side has, so no task holds
    more than two blocks, and a block returns fewer links than it has rows.
    """
    chars = texts.groupBy("id").agg(F.sum(F.length("text")).alias("chars"))
    named = members.join(groups, "id", "left").withColumn("component", F.coalesce("component_id", "id")).drop("component_id")
    parts = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"))
    largest = largest.where("parts > 1").select("key", F.col("most.component").alias("largest"))
    split = cut_lineage(named.join(largest, "key").join(chars, "id").withColumn("apart", F.expr("component != largest")).drop("largest"))
    blocks = lambda of: F.ceil(F.greatest(F.count(of) / BLOCK_ROWS, F.sum(of) / BLOCK_CHARS)).cast("int")
    sizes = split.groupBy("key").agg(blocks(F.when(F.col("apart"), F.col("chars"))).alias("lefts"), blocks(F.col("chars")).alias("rights"))
    dealt = split.join(sizes, "key").join(texts, "id")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    others = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rest = ["id", "component", "text"]
    left = dealt.where("apart").select("key", own("lefts").alias("i"), others("rights").alias("j"), F.lit(True).alias("loose"), *rest)
    right = dealt.select("key", others("lefts").alias("i"), own("rights").alias("j"), F.lit(False).alias("loose"), *rest)
    links = left.union(right).groupBy("key", "i", "j").applyInArrow(_compare(shingles, percent), "a long, b long")
    links = cut_lineage(links.distinct())
    return groups if links.isEmpty() else components(groups.toDF("a", "b").union(links))
