"""Document fingerprints by weighted minwise sampling, in Spark expressions alone.

A text's terms are its pairs of neighbouring words, each weighted by how often
it occurs. A term that occurs three times counts as three elements: its first,
second and third occurrence. Every sample is the lowest ranked of all of a
text's elements, by ranks that follow from the element alone, so two texts
share a sample with the probability of their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger.

An element ranks in every sample, in another order for each element: it has
its best rank in one sample, its second best in another, and so on. The few
best ranks of all elements nearly always decide all samples; where they don't,
all ranks are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Samples of a fingerprint, and bits kept of each.
SAMPLES = 64
SAMPLE_BITS = 18
#: Bits that order the elements whose ranks in a sample are equally good.
ORDER_BITS = 44
#: Ranks compared at first for each sample, on average; one in 2,500 texts needs more.
FIRST_RANKS = 12
#: Longer words are cut, so that a long string without spaces has several terms.
WORD_CHARS = 12
#: Neighbouring documents that are kept together, and groups of them at most.
GROUP_ROWS = 500
MOST_GROUPS = 100_000


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _elements(terms: Column) -> Column:
    """A number for each occurrence of each of the sorted ``terms``: the term for the first, a hash for the others."""

    def repeats(again: Column) -> Column:
        # ``again`` holds the places that repeat the term before them: one unbroken run for each repeated term.
        starts = F.filter(again, lambda at, i: (i == 0) | (F.get(again, i - 1) != at - 1))
        ends = F.filter(again, lambda at, i: (i == F.size(again) - 1) | (F.get(again, i + 1) != at + 1))
        return _let(ends, lambda e: F.flatten(F.transform(starts, lambda start, i: F.transform(F.sequence(start, F.get(e, i)), lambda at: F.xxhash64(F.get(terms, at), at - start)))))

    places = F.sequence(F.lit(0), F.size(terms) - 1)
    return F.concat(F.array_distinct(terms), _let(F.filter(places, lambda i: (i > 0) & (F.get(terms, i) == F.get(terms, i - 1))), repeats))


def _lowest(elements: Column, ranks: int | None = None) -> Column:
    """The lowest ranked element of each sample, by all ranks or the best ``ranks`` for each sample.

    A number holds the sample, then how good the rank is, then the element's order.
    """
    order = lambda x: x.bitwiseAND(F.lit((1 << ORDER_BITS) - 1))
    # An odd step visits every sample once.
    sample = lambda x, rank: (F.shiftrightunsigned(x, ORDER_BITS) + rank * (F.shiftrightunsigned(x, ORDER_BITS + 6).bitwiseOR(F.lit(1)))).bitwiseAND(F.lit(SAMPLES - 1))
    share = F.lit(float(ranks * SAMPLES)) / F.size(elements) if ranks else F.lit(float(SAMPLES))
    kept = F.when(share < 1, _let((share * float(1 << ORDER_BITS)).cast("long"), lambda most: F.filter(elements, lambda x: order(x) < most))).otherwise(elements)
    tried = F.sequence(F.lit(0), F.least(F.ceil(share).cast("int"), F.lit(SAMPLES)) - 1)
    ranked = _let(kept, lambda k: F.flatten(F.transform(tried, lambda rank: F.transform(k, lambda x: F.shiftleft(sample(x, rank), 50) + F.shiftleft(rank.cast("long"), ORDER_BITS) + order(x)))))
    return _let(F.sort_array(ranked), lambda p: F.filter(p, lambda x, i: (i == 0) | (F.shiftright(x, 50) != F.shiftright(F.get(p, i - 1), 50))))


def fingerprint(text: Column) -> Column:
    """Samples of ``text`` as an array of ``SAMPLES`` integers: the sample's number, then bits that tell the sampled element.

    Letter case and white space don't count. A text without words, and a null,
    has no samples.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S{1,%d}" % WORD_CHARS), F.lit(0))
    pairs = _let(words, lambda w: F.when(F.size(w) > 1, F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))
                 .otherwise(F.transform(w, lambda x: F.xxhash64(x))))
    # With all ranks compared, every sample has an element.
    sampled = lambda e: _let(_lowest(e, FIRST_RANKS), lambda first: F.when(F.size(first) == SAMPLES, first).otherwise(_lowest(e)))
    lowest = _let(F.sort_array(pairs), lambda s: F.when(F.size(s) == 0, F.array().cast("array<bigint>")).otherwise(_let(_elements(s), sampled)))
    return F.transform(lowest, lambda x: (F.shiftleft(F.shiftright(x, 50), SAMPLE_BITS) + F.shiftrightunsigned(F.xxhash64(x), 64 - SAMPLE_BITS)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of generalised Jaccard similarity.

    Two fingerprints without samples are alike.
    """
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / SAMPLES)


def as_text(samples: Column) -> Column:
    """A fingerprint as one string of hexadecimal digits, six for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def _bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are less than ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) < value, at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt to groups of neighbours in ascending ``doc_id``.

    Adds ``group``, ``place`` (its sort key in the group) and ``guest``. The
    first document of the next group is a guest at the end of each group, and
    the very first at the end of the last, so the next document of every row
    is found in its own group. Rows without an id come last; of equal ids the
    smaller text is first.
    """
    groups = max(1, min(MOST_GROUPS, docs.count() // GROUP_ROWS))
    # At most MOST_GROUPS numbers; the error in a group's size is a tenth of it.
    shares = [i / groups for i in range(1, groups)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * groups + 100).alias("ids")).first()["ids"] or []
    placed = docs.withColumn("group", F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(_bounds_below(F.col("doc_id"), sorted(set(bounds)))))
    placed = placed.withColumn("place", F.struct(F.lit(0).alias("round"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "text"))
    # One row for each group, of which there are at most MOST_GROUPS.
    firsts = placed.groupBy("group").agg(F.min("doc_id").alias("first_id"))
    before = F.lag("group").over(Window.partitionBy(F.lit(0)).orderBy("group"))
    last = F.max("group").over(Window.partitionBy(F.lit(0)))
    firsts = firsts.select(F.coalesce(before, last).alias("host"), F.when(before.isNull(), 1).otherwise(0).alias("round"), F.col("group").alias("home"), "first_id")
    guests = placed.join(F.broadcast(firsts), (F.col("group") == F.col("home")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    guests = guests.withColumn("place", F.struct("round", "place.no_id", "doc_id", "text")).withColumn("group", F.col("host"))
    return placed.withColumn("guest", F.lit(False)).unionByName(guests.select(*placed.columns, F.lit(True).alias("guest")))


def compared_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (``doc_id``, ``text``) and a half-replaced version of it.

    The edited text has the last half of its code points, rounded down,
    replaced by the first as many, or all, of the next document in ascending
    ``doc_id``; after the last comes the first. Returns ``doc_id``,
    ``n_chars``, ``edited``, the samples ``own`` and ``other`` of both texts,
    and ``near_edited`` and ``near_next``: the likeness to the edited text and
    to the next document. Null texts are empty. Repeated rows are each
    other's next. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("group").orderBy("place", "guest")
    rows = with_next(texts).withColumn("next", F.lead("text").over(order))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    rows = rows.select("doc_id", "group", "place", "guest", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), fingerprint(F.col("text")).alias("own"))
    rows = rows.withColumn("other", fingerprint(F.col("edited"))).withColumn("following", F.lead("own").over(order)).where("NOT guest")
    return rows.select("doc_id", "n_chars", "edited", "own", "other", likeness(F.col("own"), F.col("other")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
