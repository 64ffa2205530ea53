"""Exact joins of texts whose sets of word n-grams overlap.

All n-grams have one global order, rare ones first. Two sets that are similar
enough to link share one of the first few n-grams of each, so passages that many
texts have in common bring no texts together. Sets that share such an n-gram
meet in the cluster of the smallest set that has it.

To compare the sets of a cluster, the global order is cut into fragments. The
overlap of every pair is counted fragment by fragment in separate tasks, and
summed. Before that, a sketch of a bit or two for each n-gram shows which sets
differ too much to link. Only the others' texts are sent. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.graph import components, shared_copy
from tickerlake.llm.hashing import mix, shingle_sets

#: n-grams of one fragment of a cluster, or of small clusters that share a task; and texts that are compared with each other at once.
TASK_NGRAMS = 1_000_000
TASK_TEXTS = 2_000
#: n-grams are counted by the first bits of their hash; one table of counts has a megabyte at any size of the corpus.
COUNT_BITS = 18
PART = 4_096
#: n-grams that are multiplied at once when overlaps are counted, and texts up to which an n-gram counts as rare.
COLUMNS = 2_048
RARE = 12
#: Bytes of sketches that are compared at once.
SKETCH_BYTES = 256


def set_hash(ngrams: np.ndarray) -> int:
    """One signed 64-bit identity for a set of n-gram hashes."""
    return int(mix(np.add.reduce(mix(ngrams), keepdims=True) + np.uint64(len(ngrams))).astype(np.int64)[0]) if len(ngrams) else 0


class GlobalOrder:
    """The order of all n-grams: by how often those with the same first bits occur, then by hash."""

    def __init__(self, counts: np.ndarray) -> None:
        by_count = np.argsort(counts, kind="stable")
        self.place = np.empty(len(counts), np.int64)
        self.place[by_count] = np.arange(len(counts))
        #: Share of all n-grams that come before those with the same first bits.
        self.before = np.empty(len(counts))
        self.before[by_count] = (np.cumsum(counts[by_count]) - counts[by_count]) / max(1, counts.sum())

    def first(self, ngrams: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` first of a set's n-grams, given in order of their hashes."""
        return ngrams[np.argsort(self.place[ngrams >> np.uint64(64 - COUNT_BITS)], kind="stable")[:count]]

    def fragments(self, ngrams: np.ndarray, count: int) -> list[np.ndarray]:
        """A set's n-grams by fragment, with the order cut into ``count`` fragments of about the same weight."""
        if count == 1:
            return [ngrams]
        fragment = (self.before[ngrams >> np.uint64(64 - COUNT_BITS)] * count).astype(int)
        return [ngrams[fragment == i] for i in range(count)]


def global_order(docs: DataFrame, words: int) -> GlobalOrder:
    """Count the n-grams of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column("text"), words):
                np.add.at(counts, s >> np.uint64(64 - COUNT_BITS), 1)
        parts = counts.reshape(-1, PART)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def total(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
        return pa.table({"part": table.column("part")[:1], "counts": [counts.tobytes()]})

    schema = "part int, counts binary"
    texts = docs.select(F.col("text").cast("string").alias("text"))
    parts = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(total, schema)
    counts = np.zeros((1 << COUNT_BITS) // PART * PART, np.int64)
    for part, held in parts.collect():  # two megabytes in all
        counts[part * PART : (part + 1) * PART] = np.frombuffer(held, np.int64)
    return GlobalOrder(counts)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares.

    Rare n-grams add to the pairs they occur in; frequent ones are multiplied as matrices.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    ngram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    order = np.lexsort((ngram, counts[ngram]))
    owner, ngram, often = owner[order], ngram[order], counts[ngram[order]]
    overlap = np.zeros((n, n), np.float32)
    rare = min(RARE, n // 8)
    for times in range(2, rare + 1):
        low, high = np.searchsorted(often, [times, times + 1])
        texts = owner[low:high].reshape(-1, times)
        for i in range(times):
            for j in range(i + 1, times):
                np.add.at(overlap, (texts[:, i], texts[:, j]), np.float32(1))
    overlap += overlap.T
    at = np.searchsorted(often, max(2, rare + 1))
    owner, ngram = owner[at:], ngram[at:]
    column = np.cumsum(np.concatenate([[0], ngram[1:] != ngram[:-1]])) if len(ngram) else ngram
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + COLUMNS + 1, COLUMNS))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b > a:
            part = np.zeros((n, column[b - 1] - column[a] + 1), np.float32)
            part[owner[a:b], column[a:b] - column[a]] = 1
            overlap += part @ part.T
    np.fill_diagonal(overlap, sizes)
    return overlap.astype(np.int32)


def spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect what ``linked`` connects, at most one for each row."""
    label = np.arange(len(linked))
    todo = np.ones(len(linked), bool)
    for start in range(len(linked)):
        if todo[start]:
            front = np.zeros(len(linked), bool)
            front[start] = True
            while front.any():
                todo &= ~front
                label[front] = start
                front = linked[front].any(axis=0) & todo
    moved = np.flatnonzero(label != np.arange(len(linked)))
    return moved, label[moved]


def sketch(ngrams: np.ndarray) -> np.ndarray:
    """One bit for each value of the n-grams' last bits: whether an odd number of n-grams has it.

    There are at least as many bits as n-grams. Two sketches differ in no more
    bits than their sets in n-grams. The halves of a sketch, combined by
    exclusive or, are the set's sketch of half the size.
    """
    size = max(64, 1 << (len(ngrams) - 1).bit_length())
    return np.packbits(np.bincount((ngrams & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1)


def may_link(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each pair of sets, of ``sizes`` n-grams, whether their sketches leave a link possible."""
    lengths = np.array([len(s) for s in sketches])
    near = np.zeros((len(sizes), len(sizes)), bool)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        other = np.flatnonzero((lengths >= length) & (sizes * percent <= 100 * sizes[own].max()))
        folded = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, length), axis=0) for i in other])
        at = np.searchsorted(other, own)
        differ = np.zeros((len(own), len(other)), np.int64)
        for start in range(0, length, SKETCH_BYTES):
            signs = 1 - 2 * np.unpackbits(folded[:, start : start + SKETCH_BYTES], axis=1).astype(np.float32)
            differ += ((signs.shape[1] - signs[at] @ signs.T) / 2).astype(np.int64)
        small, large = np.minimum(sizes[own][:, None], sizes[other]), np.maximum(sizes[own][:, None], sizes[other])
        # Linked sets differ in so many n-grams at most.
        found = ((100 + percent) * differ <= (100 - percent) * (small + large)) & (100 * small >= percent * large)
        near[np.ix_(own, other)] |= found
        near[np.ix_(other, own)] |= found.T
    return near


def ngram_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's hash ``node`` and its ``sketch`` for every row of ``docs``."""

    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_hash, sets), pa.int64()),
                 pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "node", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, node long, sketch binary")


def clusters(docs: DataFrame, order: GlobalOrder, words: int, percent: int) -> DataFrame:
    """Hashes of sets, ``node``, by the ``root`` they meet at: any two sets that link share a root.

    Of a set with n elements as many come first in the global order as a linked
    set may lack, and one more. Such an n-gram leads all sets that have it among
    their first to the smallest of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s in shingle_sets(batch.column("text"), words):
                node = set_hash(s)
                if len(s) and node not in seen:
                    seen.add(node)
                    keys.append(shared.value.first(s, len(s) + 1 - -(-len(s) * percent // 100)))
                    nodes.append(np.full(len(keys[-1]), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"])

    keys = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "key long, node long")
    root = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    edges = shared_copy(keys.select("node", root.alias("root")).where("node <> root").distinct())
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())


def _tasks(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each cluster to comparisons of at most ``TASK_TEXTS`` texts so that any two that may link meet.

    Larger clusters are cut by size band, each text going to two bands, and a
    band that is still too large into blocks that meet in pairs.
    """
    blocks = F.ceil(F.count("*") / TASK_TEXTS).cast("long")
    large = members.groupBy("root").agg(blocks.alias("parts"))
    band = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    cut = members.join(large, "root").withColumn(
        "band", F.explode(F.when(F.col("parts") > 1, F.array(band, band + 1)).otherwise(F.array(F.lit(-1).cast("long")))))
    sizes = cut.groupBy("root", "band").agg((blocks * F.when(blocks > 1, 2).otherwise(1)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own"))))
    return (
        cut.join(sizes, ["root", "band"]).withColumn("own", own).withColumn("other", other)
        .select("doc_id", "node", "n_shingles", F.xxhash64("root", "band", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )


def _packed(tasks: DataFrame) -> DataFrame:
    """``tasks`` with a column ``pack``, by which small comparisons share a Spark task."""
    packs = max(1, (tasks.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_NGRAMS)
    return tasks.withColumn("pack", F.pmod(F.xxhash64("task"), F.lit(packs)))


def _possible(tasks: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Smaller comparisons, of the sets that ``tasks`` brings together and ``sketches`` leaves a way to link up.

    Sets that meet in several places in the same company are compared once.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        sizes, task, node = (table.column(c).to_numpy() for c in ("n_shingles", "task", "node"))
        group = np.zeros(len(table), np.int64)
        keep = np.zeros(len(table), bool)
        for held in np.split(np.arange(len(table)), np.flatnonzero(np.diff(task)) + 1):
            near = may_link([np.frombuffer(s.as_py(), np.uint8) for s in table.column("sketch")[held[0] : held[-1] + 1]], sizes[held], percent)
            some = np.flatnonzero(near.sum(axis=1) > 1)
            label = np.arange(len(some))
            moved, to = spanning_edges(near[np.ix_(some, some)])
            label[moved] = to
            keep[held[some]] = True
            for first in np.unique(label):
                members = held[some[label == first]]
                group[members] = set_hash(node[members].astype(np.uint64))
        return table.select(["doc_id", "node", "n_shingles"]).append_column("task", pa.array(group)).filter(pa.array(keep))

    return _packed(tasks).join(sketches, "node").groupBy("pack").applyInArrow(run, "doc_id long, node long, n_shingles long, task long").distinct()


def links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the sets that links of ``percent`` or more connect."""
    order = global_order(docs, words)
    one_each = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    members = shared_copy(clusters(docs, order, words, percent).join(one_each, "node"))
    sketches = sets.groupBy("node").agg(F.first("sketch").alias("sketch"))
    tasks = shared_copy(_possible(shared_copy(_tasks(members, percent)), sketches, percent))
    fragments = tasks.groupBy("task").agg(F.ceil(F.sum("n_shingles") / TASK_NGRAMS).cast("int").alias("fragments"))
    dealt = _packed(tasks).join(fragments, "task")
    shared = docs.sparkSession.sparkContext.broadcast(order)
    part = "pack long, task long, node long, fragment int, text string, ngrams binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the sets of large comparisons; texts take less room than their n-grams, so the others go as they are."""
        for batch in batches:
            whole = batch.filter(pc.equal(batch.column("fragments"), 1))
            yield pa.RecordBatch.from_arrays(
                [*(whole.column(c) for c in ("pack", "task", "node")), pa.array(np.zeros(len(whole), np.int32)), whole.column("text"),
                 pa.nulls(len(whole), pa.binary())], ["pack", "task", "node", "fragment", "text", "ngrams"])
            large = batch.filter(pc.greater(batch.column("fragments"), 1))
            columns = [large.column(c).to_pylist() for c in ("node", "task", "pack", "fragments")]
            for node, task, pack, count, s in zip(*columns, shingle_sets(large.column("text"), words), strict=True):
                if set_hash(s) == node:  # another text may have the same doc_id
                    parts = shared.value.fragments(s, count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([pack] * count), pa.array([task] * count), pa.array([node] * count), pa.array(range(count), pa.int32()),
                         pa.nulls(count, pa.string()), pa.array([p.tobytes() for p in parts])], ["pack", "task", "node", "fragment", "text", "ngrams"])

    def count(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("task", "ascending"), ("node", "ascending")]).combine_chunks()
        task, node = rows.column("task").to_numpy(), rows.column("node").to_numpy()
        out = []
        for held in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(task)) + 1):
            some = rows.slice(held[0], len(held))
            sets: dict[int, np.ndarray] = {}
            for n, ngrams, s in zip(node[held].tolist(), some.column("ngrams"), shingle_sets(some.column("text").combine_chunks(), words), strict=True):
                if n not in sets and (ngrams.is_valid or set_hash(s) == n):
                    sets[n] = np.frombuffer(ngrams.as_py(), np.uint64) if ngrams.is_valid else s
            found = overlaps(list(sets.values()))
            out.append((rows.column("pack")[0].as_py(), int(task[held[0]]), np.array(list(sets), np.int64).tobytes(), found.tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                        ["pack", "task", "nodes", "overlaps"])

    def link(table: pa.Table) -> pa.Table:
        summed: dict[int, list[np.ndarray]] = {}
        for task, nodes, counts in zip(*(table.column(c) for c in ("task", "nodes", "overlaps")), strict=True):
            counts = np.frombuffer(counts.as_py(), np.int32)
            if task.as_py() in summed:
                summed[task.as_py()][1] += counts
            else:
                summed[task.as_py()] = [np.frombuffer(nodes.as_py(), np.int64), counts.copy()]
        edges = [np.zeros((2, 0), np.int64)]
        for nodes, counts in summed.values():
            shared_ngrams = counts.reshape(len(nodes), -1).astype(np.int64)
            sizes = shared_ngrams.diagonal()
            a, b = spanning_edges(100 * shared_ngrams >= percent * (sizes[:, None] + sizes - shared_ngrams))
            edges.append(np.stack([nodes[a], nodes[b]]))
        a, b = np.concatenate(edges, axis=1)
        return pa.table({"a": a, "b": b})

    # Members grow with the corpus: always a merge join, never a broadcast.
    texts = dealt.hint("merge").join(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")), "doc_id")
    parts = texts.select("text", "node", "task", "pack", "fragments").mapInArrow(cut, part)
    counted = parts.groupBy("pack", "fragment").applyInArrow(count, "pack long, task long, nodes binary, overlaps binary")
    return counted.groupBy("pack").applyInArrow(link, "a long, b long")


def ngram_jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) that are near copies of each other.

    A text's set holds its distinct runs of ``words`` words, A-Z lower-cased;
    a shorter text has its whole sequence as one. Two texts link when 100
    times the intersection is at least ``percent`` times the union. Returns
    for each row ``doc_id``, ``n_shingles`` (the set's size), ``node`` (its
    hash) and ``component_id``, the smallest ``doc_id`` reachable by links.

    Texts without words, and nulls, link with nothing and are their own
    component. Repeated rows come back repeated. Columns other than the two
    are ignored.
    """
    sets = shared_copy(ngram_sets(docs, words))
    roots = components(links(docs, sets.where("n_shingles > 0"), words, percent))
    rooted = sets.where("n_shingles > 0").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "node", "component_id"]
    return rooted.join(smallest, "root").select(columns).unionByName(alone.select(columns))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest ``doc_id``.

    Rows without words stay. Of whole rows that are repeated, one stays.
    """
    groups = ngram_jaccard_components(docs, words, percent)
    keep = groups.where("doc_id IS NULL OR doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(keep, F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates()
