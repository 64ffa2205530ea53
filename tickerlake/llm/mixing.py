"""Mixing sources to target weights with histograms of hashed documents.

Every document has a hash, a fixed place on a line. Of each source the mix
takes the documents below a threshold. Token sums per source and hash bucket
show in which bucket the budget runs out; only that bucket is cut finer, and
then a filter suffices. Nothing is sorted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickerlake.llm.graph import shared_copy
from tickerlake.llm.hashing import chunks

BUCKET_BITS = 10
LEVELS = 4


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words between ASCII white space; 0 for a null."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *[np.diff(chunk.words()[2]) for chunk in chunks(texts)]]))


def target_sizes(totals: list[tuple[str | None, int]], weights: list[float], percent: float, repeats: int) -> dict[str | None, float]:
    """Share ``percent`` of all sizes among the sources by weight, none above ``repeats`` times its own size.

    Sources take the weights in turn, ordered by code point with null last.
    What a full source can't take is shared among the others by weight.
    """
    order = sorted(totals, key=lambda t: (t[0] is None, t[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(order)}
    most = {name: float(repeats * size) for name, size in order}
    left = min(percent / 100 * sum(size for _, size in order), sum(most.values()))
    targets: dict[str | None, float] = {}
    while len(targets) < len(most):
        open_weight = math.fsum(weight[s] for s in most if s not in targets)
        full = {s: most[s] for s in most if s not in targets and left * weight[s] / open_weight >= most[s]}
        if not full:
            return targets | {s: left * weight[s] / open_weight for s in most if s not in targets}
        targets |= full
        left = max(0.0, left - math.fsum(full.values()))
    return targets


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its documents' sizes come nearest to its budget.

    Each level splits the bucket in which the budget runs out into finer ones.
    """
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("low"))
    for level in range(1, LEVELS + 1):
        step = 1 << (BUCKET_BITS * (LEVELS - level))
        inside = sized.join(found, sized.source.eqNullSafe(found.source)).where(
            (F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + step * (1 << BUCKET_BITS)))
        sums = inside.groupBy(found.source, "budget", "low", F.floor((F.col("place") - F.col("low")) / step).alias("bucket")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        passed = sums.withColumn("upto", upto).where("upto > budget").groupBy("source").agg(F.min_by(F.struct("low", "bucket", "size", "upto", "budget"), "bucket").alias("cut"))
        cut = F.col("cut")
        rest = cut.budget - (cut.upto - cut["size"])
        # At the last level the whole bucket is taken if that comes nearer.
        over = F.when(rest * 2 > cut["size"], 1).otherwise(0) if level == LEVELS else F.lit(0)
        low = cut.low + (cut.bucket + over) * step
        top = F.lit(1 << (BUCKET_BITS * LEVELS)).cast("long")
        done = found.join(passed.withColumnRenamed("source", "passed"), F.col("source").eqNullSafe(F.col("passed")), "left")
        found = shared_copy(done.select("source", F.when(cut.isNotNull(), rest).otherwise(F.col("budget")).alias("budget"), F.when(cut.isNotNull(), low).otherwise(top if level == 1 else F.col("low") + step * (1 << BUCKET_BITS)).cast("long").alias("low")))
    return found.select("source", F.col("low").alias("threshold"))


def mixture(docs: DataFrame, weights: list[float], percent: float = 100, repeats: int = 1) -> DataFrame:
    """How often a mix takes each row of ``docs`` (``doc_id``, ``source``, ``text``).

    The sources' target sizes, in words, share ``percent`` of all words by
    ``weights``; see ``target_sizes``. Returns ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``copies``: each document is
    taken as often as its source is taken whole, and those whose hash lies
    below the source's threshold once more. The hash is of ``doc_id`` and the
    text, so reruns agree, and repeated rows are taken together.

    Null and empty texts have size 0 and follow the same rule; rows without a
    source form one source. Columns other than the three are ignored. The
    driver holds one number per source.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BUCKET_BITS * LEVELS)
    sized = shared_copy(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size"), place.alias("place")))
    totals = [(r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    targets = target_sizes(totals, weights, percent, repeats)
    rows = [(s, size, targets[s], int(targets[s] // size) if size else 0) for s, size in totals]
    plan = docs.sparkSession.createDataFrame(
        [(s, size, target, whole, float(target - whole * size)) for s, size, target, whole in rows],
        "source string, source_size long, target double, whole long, budget double")
    cuts = plan.join(_thresholds(sized, plan).withColumnRenamed("source", "cut_source"), F.col("source").eqNullSafe(F.col("cut_source"))).drop("source")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "source", "size", "place", "source_size", "target",
        (F.col("whole") + ((F.col("budget") > 0) & (F.col("place") < F.col("threshold"))).cast("long")).alias("copies"))


def mixed(docs: DataFrame, weights: list[float], percent: float = 100, repeats: int = 1) -> DataFrame:
    """The rows of ``docs`` as often as ``mixture`` takes them, with the same columns."""
    takes = mixture(docs, weights, percent, repeats).where("copies > 0").select(
        F.col("doc_id").alias("_taken_id"), F.col("place").alias("_taken_place"), F.col("copies").alias("_copies")).distinct()
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BUCKET_BITS * LEVELS)
    joined = docs.join(takes, F.col("doc_id").eqNullSafe(F.col("_taken_id")) & (place == F.col("_taken_place")))
    return joined.withColumn("_taken_id", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
