"""Removing lines that recur across documents, with levelled sorted runs of line hashes.

Documents are taken in batches, the newest (largest ``doc_id``) first. A batch
is matched with the runs of all line hashes met so far: lines that no run holds
are met for the first time and become a new run, lines that a run holds are
older copies. After every few runs those of one level are merged into one of
the next, so a batch meets few of them. All work is on hashes; the texts are
read once for the hashes and once to take lines out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.graph import shared_copy

#: Batches that the documents are taken in, and runs of one level that are merged into one of the next.
BATCHES = 4
FAN_IN = 2
#: A line hash with more than this share of all lines is looked up in a broadcast table, which has at most as many rows.
HOT_LINES = 10_000

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Two independent 64-bit hashes identify a line.
KEY = ["high", "low"]


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``position`` and hashes of every line that has ``min_chars`` characters once trimmed."""
    lines = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).where(F.length("line") >= min_chars)
    same = F.translate("line", UPPER, UPPER.lower())
    return trimmed.withColumn("line", same).select(
        "doc_id", "position", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))


class Runs:
    """Sorted runs of line hashes, in levels; a hash is in one run only."""

    def __init__(self, fan_in: int = FAN_IN) -> None:
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, run: DataFrame, level: int = 0) -> None:
        """Add a run and merge the level's runs into one of the next level once there are ``fan_in``."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            merged = _union(self.levels[level])
            self.levels[level] = []
            self.add(shared_copy(merged.repartition(*KEY).sortWithinPartitions(*KEY)), level + 1)

    def all(self) -> DataFrame | None:
        """The rows of all runs, or None before the first."""
        runs = [run for level in self.levels for run in level]
        return _union(runs) if runs else None


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def recurring_lines(lines: DataFrame, min_docs: int, batches: int = BATCHES, fan_in: int = FAN_IN) -> DataFrame:
    """Hashes that at least ``min_docs`` documents hold, each with the ``newest`` of them and the number of ``older`` ones."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    cuts = lines.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else []
    cuts = sorted(set(cuts or []), reverse=True)
    runs, copies = Runs(fan_in), []
    for above, upto in zip([*cuts, None], [None, *cuts], strict=True):
        batch = lines
        if above is not None:
            batch = batch.where(F.col("doc_id") > above)
        if upto is not None:
            batch = batch.where(F.col("doc_id") <= upto)
        own = batch.groupBy(*KEY).agg(F.countDistinct("doc_id").alias("docs"), F.max("doc_id").alias("newest"))
        met = runs.all()
        if met is None:
            own = own.withColumn("met", F.lit(False))
        else:
            own = own.hint("merge").join(met.select(*KEY, F.lit(True).alias("met")), KEY, "left").fillna(False, ["met"])
        own = shared_copy(own.sortWithinPartitions(*KEY))
        runs.add(own.where("NOT met").select(*KEY, "newest"))
        copies.append(own.select(*KEY, F.when(F.col("met"), F.col("docs")).otherwise(F.col("docs") - 1).alias("older")).where("older > 0"))
    older = _union(copies).groupBy(*KEY).agg(F.sum("older").alias("older")).where(F.col("older") >= min_docs - 1)
    return older.join(runs.all(), KEY)


def without_recurring_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Take lines that at least ``min_docs`` documents hold out of all but the newest of these.

    ``docs`` has ``doc_id``, which identifies a document, and ``text``. Lines
    end at a line feed and count as equal whatever white space is around them
    and whether A-Z are upper or lower case; those with fewer than
    ``min_chars`` characters stay. Returns ``doc_id``, ``text`` (the lines
    that stay), ``n_lines`` (before) and ``n_dropped``.

    A line repeated within one document counts once, and all its copies stay
    or go together. Null and empty texts have one empty line. Rows without a
    ``doc_id`` keep all lines and don't count. Repeated rows count as one
    document and come back repeated. Other columns are ignored.
    """
    lines = shared_copy(line_hashes(docs, min_chars))
    recurring = shared_copy(recurring_lines(lines, min_docs))
    often = F.col("older") > lines.count() // HOT_LINES
    hot = recurring.where(often).select(*KEY, "newest")
    looked_up = lines.join(F.broadcast(hot), KEY, "left")
    rest = looked_up.where("newest IS NULL").drop("newest").join(recurring.where(~often).select(*KEY, "newest"), KEY)
    dropped = (
        looked_up.unionByName(rest).where("doc_id <> newest")
        .groupBy(F.col("doc_id").alias("held_by")).agg(F.collect_set("position").alias("gone"))
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    cut = texts.join(dropped, F.col("doc_id").cast("long") == F.col("held_by"), "left").withColumn("lines", split_lines(F.col("text")))
    # A set difference of positions takes linear time, however many lines a text has.
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return cut.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
