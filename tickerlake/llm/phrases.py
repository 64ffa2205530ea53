"""Word collocations found by sampling and exact counting, after Toivonen.

A sample of the texts proposes phrases. A pass over all texts counts their
negative border by short codes: the phrases that were not proposed although all
their parts were. If one of the border turns out to be frequent, its extensions
may be too, so it is added to the proposals and a second pass counts what is new
in the border, and the extensions of that. A last pass spells out and counts the
proposals and what was found in the border. So no phrase is counted twice but
the few found late, and the result is exact whatever the sample holds.

Tasks look proposals up in a bitmap of fixed size. Phrases that share their bits
cause a few more to be spelled out and never lose one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.graph import shared_copy
from tickerlake.llm.hashing import Chunk, chunks, mix, range_hashes

#: One in so many distinct texts is in the sample, and a phrase is proposed from so many occurrences there at least.
SAMPLE_ONE_IN = 4
SAMPLE_COUNT = 2
#: A bitmap has some eight bits for each phrase, and two to these powers at least and at most: half a MB and 16 MB.
#: The least leaves room for what a poor sample misses.
LEAST_BITS = 22
MOST_BITS = 27
#: Bytes of text that are read together, and phrases that a task counts before it hands them on.
CHUNK_BYTES = 1 << 20
HELD_CODES = 4_000_000
HELD_PHRASES = 1_000_000

BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C13)

#: The last bits of a phrase's code hold its number of words, up to seven.
LENGTH = np.uint64(7)
NAMES = ["lang", "words", "phrase", "n"]


def _marked(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether both bits of each phrase code are set."""

    def bit(of: np.ndarray) -> np.ndarray:
        at = of >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
        return bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)

    return bit(codes) & bit(codes << np.uint64(32)) & 1 == 1


def bitmap_of(codes: DataFrame, bits: int | None = None) -> np.ndarray:
    """Bitmap of two to the power of ``bits`` with two bits for each phrase in ``codes`` (column ``code``), put together on Spark."""
    if bits is None:
        bits = min(MOST_BITS, max(LEAST_BITS, (8 * codes.count()).bit_length()))
    at = F.shiftrightunsigned("half", 64 - bits) + 1
    halves = codes.select(F.explode(F.array("code", F.shiftleft("code", 32))).alias("half"))
    parts = halves.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(1 << (bits - 3), np.uint8)
    for part, held in parts.collect():  # at most 16 MB in all
        out[(part - 1) * 4096 : part * 4096] = np.frombuffer(held, np.uint8)
    return out


class ChunkPhrases:
    """The phrases of some consecutive texts, as 64-bit codes by length and first word."""

    def __init__(self, chunk: Chunk, text_codes: np.ndarray, longest: int) -> None:
        self.chunk = chunk
        sums = chunk.prefix_sums()
        self.starts, self.ends, first_word = chunk.words(_IS_GAP)
        words = range_hashes(sums, self.starts, self.ends)
        self.text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
        broken = np.zeros(len(chunk.data) + 1, np.int64)
        np.cumsum(_IS_BREAK[chunk.data], out=broken[1:])
        piece = broken[self.starts]
        #: ``codes[k]`` and ``whole[k]``: code of the k + 1 words from each word on, and whether they lie in one piece.
        self.codes = [mix(words + text_codes[self.text]) & ~LENGTH | np.uint64(1)]
        self.whole = [np.ones(len(words), bool)]
        for k in range(1, longest):
            n = max(0, len(words) - k)
            self.codes.append(mix(self.codes[-1][:n] * _STEP + words[k:]) & ~LENGTH | np.uint64(k + 1))
            self.whole.append((self.text[k:] == self.text[:n]) & (piece[k:] == piece[:n]))

    def countable(self, k: int, bitmap: np.ndarray) -> np.ndarray:
        """Phrases of ``k + 1`` words whose two parts of ``k`` words are both marked; single words have no parts."""
        if not k:
            return self.whole[0]
        marked = _marked(bitmap, self.codes[k - 1])
        return self.whole[k] & marked[:-1] & marked[1:]

    def border(self, now: np.ndarray, before: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """For each length, the phrases that aren't marked in ``now`` although their parts are.

        With ``before``, what its border held already is left out, and parts
        that are only being counted now will do, so nothing is left for later.
        """
        likely = np.ones(len(self.starts) + 1, bool)
        for k, codes in enumerate(self.codes):
            marked = _marked(now, codes)
            new = self.whole[k] & likely[:-1] & likely[1:] & ~marked
            if before is not None:
                new &= ~self.countable(k, before)
            yield new
            likely = marked if before is None else marked | new

    def texts(self, k: int, first: np.ndarray) -> pa.Array:
        """The phrases of ``k + 1`` words that begin at the given words, in lower case, joined by spaces."""
        if not len(first):
            return pa.array([], pa.string())
        bounds = np.stack([self.starts, self.ends], axis=1).ravel()
        parts = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(_LOWER[self.chunk.data]))
        words = [parts.take(pa.array(2 * (first + i))) for i in range(k + 1)]
        return pc.binary_join_element_wise(*words, " ") if k else words[0]


def _by_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def _phrases(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[ChunkPhrases, pa.Array]]:
    """The phrases of a batch of ``lang``, ``text``, chunk by chunk, with the language of each text."""
    langs = batch.column("lang").dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()]
    codes = np.array(salts, np.uint64)[langs.indices.to_numpy()]
    for chunk in chunks(batch.column("text"), CHUNK_BYTES):
        held = slice(chunk.first, chunk.first + len(chunk.bounds) - 1)
        yield ChunkPhrases(chunk, codes[held], longest), batch.column("lang")[held]


def phrase_codes(texts: DataFrame, longest: int, now: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Codes of the phrases in ``texts`` and how often each occurs: ``code``, ``n``.

    With the bitmap ``now`` only the negative border of the phrases marked there
    is counted, without what the border of ``before`` held already.
    """
    sets = texts.sparkSession.sparkContext.broadcast((now, before))

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = sets.value
        held: list[np.ndarray] = []
        for batch in batches:
            for found, _ in _phrases(batch, longest):
                wanted = found.whole if now is None else found.border(now, before)
                held += [codes[which] for codes, which in zip(found.codes, wanted, strict=True)]
                if sum(map(len, held)) > HELD_CODES:
                    yield counted(held)
        yield counted(held)

    # Tasks have summed already; as most phrases are rare, Spark's own sum before the shuffle would hardly make them fewer.
    return texts.mapInArrow(run, "code long, n long").repartition("code").groupBy("code").agg(F.sum("n").alias("n"))


def border_failures(frequent: DataFrame, longest: int, proposed: np.ndarray) -> DataFrame:
    """Frequent phrases that could be part of longer ones and weren't proposed."""
    marks = frequent.sparkSession.sparkContext.broadcast(proposed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            missed = codes[~_marked(marks.value, codes) & ((codes & LENGTH) < longest)]
            yield pa.RecordBatch.from_arrays([pa.array(missed.view(np.int64))], ["code"])

    return frequent.select("code").mapInArrow(run, "code long")


def named_phrases(texts: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """The phrases marked in ``frequent``, spelled out and counted by their text: ``lang``, ``words``, ``phrase``, ``n``.

    The empty phrase of each language occurs once for each word.
    """
    marks = texts.sparkSession.sparkContext.broadcast(frequent)
    schema = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.Table.from_batches(held, schema).group_by(NAMES[:3]).aggregate([("n", "sum")]).rename_columns(NAMES)
        held.clear()
        yield from total.to_batches(HELD_PHRASES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for found, langs in _phrases(batch, longest):
                words = pa.table({"lang": langs, "n": np.bincount(found.text, minlength=len(langs))}).group_by("lang").aggregate([("n", "sum")])
                nothing = [pa.array(np.zeros(len(words), np.int32)), pa.array([""] * len(words))]
                held.append(pa.RecordBatch.from_arrays([words["lang"].combine_chunks(), *nothing, words["n_sum"].combine_chunks()], schema=schema))
                for k in range(longest):
                    at = np.flatnonzero(found.whole[k] & _marked(marks.value, found.codes[k]))
                    _, first, n = np.unique(found.codes[k][at], return_index=True, return_counts=True)
                    at = at[first]
                    held.append(pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(found.text[at])), pa.array(np.full(len(at), k + 1, np.int32)), found.texts(k, at), pa.array(n)], schema=schema))
                if sum(map(len, held)) > HELD_PHRASES:
                    yield from counted(held)
        yield from counted(held)

    rows = texts.mapInArrow(run, "lang string, words int, phrase string, n long")
    return rows.repartition("lang", "words", "phrase").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times in its language.

    Returns ``lang``, ``words``, ``phrase`` and ``n``, and a row with the empty
    phrase for each language, whose ``n`` is the number of all words. The last
    pass counts phrases by their text, so that equal codes of different phrases
    do no harm.
    """
    texts = _by_language(docs)
    # The longest phrases have no extensions, so the sample needn't propose them.
    sample = phrase_codes(texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_one_in)) == 0), max(1, longest - 1))
    likely = F.col("n") >= max(SAMPLE_COUNT, -(-min_count // sample_one_in))
    proposed = bitmap_of(shared_copy(sample.where(likely).select("code")))
    bits = (len(proposed) * 8).bit_length() - 1
    frequent = shared_copy(phrase_codes(texts, longest, proposed).where(F.col("n") >= min_count))
    missed = bitmap_of(border_failures(frequent, longest, proposed), bits)
    if missed.any():
        before, proposed = proposed, proposed | missed
        frequent = frequent.unionByName(shared_copy(phrase_codes(texts, longest, proposed, before).where(F.col("n") >= min_count)))
    named = named_phrases(texts, longest, proposed | bitmap_of(frequent.select("code"), bits))
    return shared_copy(named.where((F.col("n") >= min_count) | (F.col("words") == 0)))


def _inner_phrases(longest: int) -> Column:
    """All runs of at least two words within a phrase that is longer than the run."""
    parts = F.split("phrase", " ")
    runs = [
        F.when(F.col("words") == words, F.array(*[
            F.array_join(F.slice(parts, start, size), " ") for size in range(2, words) for start in range(1, words - size + 2)]))
        for words in range(3, longest + 1)
    ]
    return F.coalesce(*runs) if runs else F.array().cast("array<string>")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, keep: int = 2_000, sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Each language's ``keep`` phrases whose words stand together most, compared with how often their parts occur.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). Phrases have 2 to
    ``longest`` words, A-Z in lower case, don't reach over punctuation or line
    ends, and occur at least ``min_count`` times. A phrase that occurs ``a``
    times is cut in two where its ``score``, a million times ``a * a / (l * r)``
    rounded down, is smallest; ``l`` and ``r`` are the occurrences of the
    parts. A phrase is left out if a longer one around it occurs at least half
    as often. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.

    Null and empty texts have no words. Repeated rows count as often as they
    occur. Ties go to more occurrences, then to the phrase's bytes. Other
    columns are ignored.
    """
    counts = frequent_phrases(docs, longest, min_count, sample_one_in)
    found = counts.where("words >= 2").withColumnRenamed("n", "a")
    part = counts.where("words > 0")
    cut = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    sides = cut.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    sides = sides.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    sides = sides.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals hold the products exactly; the quotient is at most a million.
    wide = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    sides = sides.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"]).cast("decimal(31,0)")).withColumn("below", wide["l"] * wide["r"])
    scored = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("best"))
    around = found.where("words > 2").select("lang", F.explode(_inner_phrases(longest)).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
