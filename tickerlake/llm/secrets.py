"""Finding secrets in texts by pattern and by how little they compress.

Three patterns find assigned passwords and tokens, access keys and long hex
strings. Further candidates are strings that follow a telling word, such as
``credentials`` or ``bearer``. Each is compressed behind the text around it
with a compressor that already knows common identifiers: a name adds few
bytes, a random string about its full information. Private keys between their
BEGIN and END lines are found whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
LEAST_ASSIGNED = 8
ACCESS = re.compile("AKIA[A-Z0-9]+")
LEAST_ACCESS = 16
HEX = re.compile("[0-9a-f]{32,}")

#: Words that make the string behind them worth measuring.
TELLING = ("password", "passwd", "secret", "token", "apikey", "api_key", "api-key", "credential", "bearer", "private_key",
           "private key", "access_key", "access key", "auth", "passphrase", "pwd", "signature", "-----begin")
TELLING_PATTERN = re.compile("(?ai:" + "|".join(map(re.escape, TELLING)) + ")")
#: A candidate has 16 characters or more, with a digit, and begins where a name or value may begin.
LEAST_CANDIDATE = 16
RUN = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
BEGINS = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]")
NO_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=.~-"
#: The line before a private key, and its lines where they are cut off before the last.
KEY_BEGINS = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
KEY_LINES = re.compile(r"(?:(?:\s|\\[nr])*[A-Za-z0-9+/]{16,}={0,2})+")
KEY_LINE = re.compile("[A-Za-z0-9+/]{16,}={0,2}")
#: Characters behind a telling word, or behind a secret found there, in which a candidate may begin, and characters of text it is compressed behind.
REACH = 48
SURROUNDINGS = 400
#: Characters of a candidate that tell whether it compresses.
MEASURED = 1_024
#: Compressed bytes that a secret adds at least, in all and for each character; random strings add about 0.9 each.
LEAST_BYTES = 12
LEAST_RATE = 0.78

#: What code and settings around secrets commonly say.
IDENTIFIERS = """
abstract access account address admin algorithm application argument array assert async attribute authorization
await background base64 basic bearer boolean bucket buffer build cache callback certificate char class client
cluster code column command component config configuration connection console const constructor container content
context controller cookie count create credentials current data database debug default define delete description
development directory document domain double element email enable encoding endpoint environment error event example
exception export extends false field file filter float format function generate global group handler hash header
height host http https image implements import index initialize input instance integer interface internal invalid
item iterator json key language length level library license list local location login long manager map message
method model module name namespace network null number object offset operation option order output package page
parameter parent parse password path pattern permission placeholder plugin pointer port position prefix private
process production project property protected protocol provider public query queue random range read record region
register release remote request required reset resource response result return role root route schema scope script
secret section select sequence server service session setting signature size source start state static status
storage stream string struct subject success suffix switch system table target task template test text thread
throw time timeout timestamp title token total transaction true type undefined unique update upload url user
username utf-8 validate value variable vector version view virtual void width window worker write your_api_key_here
changeme xxxxxxxxxxxxxxxx 0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789
"""


class Span(NamedTuple):
    """A finding: code points from ``start`` up to, not including, ``end``."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def pattern_spans(text: str) -> list[Span]:
    """What the three patterns find, by start and kind; matches too short for their kind are dropped."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    return sorted(found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def key_spans(text: str) -> list[Span]:
    """Private keys, from behind the BEGIN line up to the END line or as far as there are lines of a key."""
    found = []
    for begin in KEY_BEGINS.finditer(text):
        end = text.find("-----", begin.end())
        if end < 0 or not text.startswith("-----END", end):
            lines = KEY_LINES.match(text, begin.end())
            end = lines.end() if lines else begin.end()
        body = text[begin.end() : end]
        # Prose that only mentions both lines has few long words.
        if 2 * sum(len(line) for line in KEY_LINE.findall(body)) > len(body):
            first = re.match(r"(?:\s|\\[nr])*", body).end()
            last = re.search(r"(?:\s|\\[nr])*\Z", body[-100:]).start() - len(body[-100:])
            found.append(Span(begin.end() + first, 3, end + last))
    return found


def surroundings(text: str, start: int, end: int) -> str:
    """The text around a candidate with its other copies blanked, so that a repeated secret is as new as a single one."""
    # Copies may differ in a full stop behind them or a name before them.
    core = max(re.split("[=.~]+", text[start : min(end, start + MEASURED)]), key=len)
    margin = SURROUNDINGS + len(core)
    before, after = (t.replace(core, " " * len(core)) for t in (text[max(0, start - margin) : start], text[end : end + margin]))
    return before[-SURROUNDINGS:] + after[:SURROUNDINGS]


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """Start and end of the stretches that ``spans`` cover, in order."""
    out: list[tuple[int, int]] = []
    for s in sorted(spans):
        if out and s.start < out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], s.end)
        else:
            out.append((s.start, s.end))
    return out


class Candidates:
    """The strings of a text that may be secrets, found in time that grows with the text alone."""

    def __init__(self, text: str) -> None:
        self.text = text
        #: Begin and end of each run, and the end of its last digit.
        self.runs = [(m.start(), m.end(), m.start() + len(m[0].rstrip(NO_DIGITS))) for m in RUN.finditer(text)]
        self.ends = [end for _, end, _ in self.runs]

    def within(self, run: int, at: int, reach: int) -> tuple[int, int] | None:
        """Start and end of the candidate in a run, if it begins behind ``at`` and within ``reach``."""
        start, end, digit = self.runs[run]
        begin = BEGINS.search(self.text, max(start, at), min(end, reach + 1))
        return (begin.start(), end) if begin and end - begin.start() >= LEAST_CANDIDATE and digit > begin.start() else None


class NoveltyMeter:
    """Counts the compressed bytes that a string adds to the text around it."""

    def __init__(self) -> None:
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_checksum=False, write_content_size=False)

    def added_bytes(self, around: str, candidate: str) -> int:
        """Marginal compressed size of ``candidate`` behind ``around``."""
        body = around.encode("utf-8", "replace")
        return len(self.compressor.compress(body + candidate.encode())) - len(self.compressor.compress(body))

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Private keys, and incompressible strings behind telling words that no span in ``known`` touches."""
        lower = text.lower()
        if not any(word in lower for word in TELLING):
            return []
        keys = key_spans(text) if "-----BEGIN" in text else []
        taken = _merged(known + keys)
        starts = [start for start, _ in taken]
        candidates, found, plain = Candidates(text), {}, set()
        for telling in TELLING_PATTERN.finditer(text):
            at, reach = telling.end(), telling.end() + REACH
            for run in range(bisect_right(candidates.ends, at), len(candidates.runs)):
                if candidates.runs[run][0] > reach:
                    break
                start, end = candidates.within(run, at, reach) or (-1, -1)
                # What follows a string that was found before has been measured with it.
                if start in found:
                    break
                before = bisect_left(starts, end) - 1
                if start < 0 or start in plain or (before >= 0 and taken[before][1] > start):
                    continue
                if self.is_novel(text, start, end):
                    found[start] = Span(start, 3, end)
                    reach = end + REACH
                else:
                    plain.add(start)
        return keys + list(found.values())

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Whether a candidate adds nearly as many bytes as a random string would."""
        measured = text[start : min(end, start + MEASURED)]
        return self.added_bytes(surroundings(text, start, end), measured) >= max(LEAST_BYTES, LEAST_RATE * len(measured))


def secret_spans(docs: DataFrame) -> DataFrame:
    """All findings in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``found``, an array of structs ``kind``, ``start``
    and ``end`` (code points, end exclusive) by start, then in the order of
    ``KINDS``. Null and empty texts have none. Repeated rows come back
    repeated; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                spans = sorted(spans + meter.spans(text, spans))
                found.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, found array<struct<kind: string, start: long, end: long>>")


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars``, where there is one, counted anew.

    All rows and columns stay; texts without findings, and nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        meter, out = NoveltyMeter(), []
        for text in texts.to_pylist():
            spans = pattern_spans(text or "")
            at, parts = 0, []
            for s in sorted(spans + meter.spans(text or "", spans)):
                if s.start >= at:
                    parts += [text[at : s.start], mark]
                at = max(at, s.end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    cleaned = docs.withColumn("text", clean(F.col("text").cast("string")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
