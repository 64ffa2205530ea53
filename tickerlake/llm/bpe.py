"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Merging pairs one by one takes a pass for every merge. Here an Aho-Corasick
automaton finds all tokens in a word at once, and the longest ones that fit are
laid from left to right. A token fits after another if plain merging would
leave just these two; that answer is kept in a table. Where nothing fits, the
last token is taken back for a shorter one. The result equals that of merging.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordIds(dict):
    """Ids of each word as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.encode(word), "<u4").tobytes()
        return ids


class Coder:
    """Encoder and decoder for one vocabulary file of the tokenizers library.

    It takes files of byte-level BPE whose words end in a marker, which compose
    and lower-case a text and split it by a pattern: the text of such a file is
    the argument. Special tokens in a text get their own ids.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.symbols = byte_symbols()
        if lacking := [s for s in self.symbols if s not in self.ids or s + self.end not in self.ids]:
            raise ValueError(f"the vocabulary lacks the byte symbols {lacking}")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.matcher = ahocorasick.Automaton()
        for token in self.ids:
            if token not in self.special:
                # The end marker becomes one character, a space, which no symbol uses.
                text = token.removesuffix(self.end) + " " if token.endswith(self.end) else token
                self.matcher.add_word(text, (len(text), token))
        self.matcher.make_automaton()
        self.halves = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.edges: dict[tuple[str, bool], list[tuple[str, int]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known = WordIds(self._encode_word)
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        parts = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.offsets = np.cumsum([0, *map(len, parts)])
        self.pieces = np.frombuffer(b"".join(parts), np.uint8)

    def merged(self, symbols: list[str]) -> list[str]:
        """What plain merging leaves: the pair of lowest rank first, until no pair has a rank."""
        while len(symbols) > 1:
            best = min(zip(symbols[:-1], symbols[1:], strict=True), key=lambda pair: self.ranks.get(pair, len(self.ranks)))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(symbols):
                two = tuple(symbols[i : i + 2]) == best
                out.append(symbols[i] + symbols[i + 1] if two else symbols[i])
                i += 1 + two
            symbols = out
        return symbols

    def _symbols_of(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            body = token.removesuffix(self.end)
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _edge(self, token: str, right: bool) -> list[tuple[str, int]]:
        """The pieces that stand at one end of a token while it is merged, each with the rank that ends it."""
        found = self.edges.get((token, right))
        if found is None:
            found, piece, until = [], token, len(self.ranks)
            while True:
                found.append((piece, until))
                if piece not in self.halves:
                    break
                until, *halves = self.halves[piece]
                piece = halves[right]
            self.edges[token, right] = found
        return found

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' symbols gives the two tokens again; ``left`` may be empty.

        It does not if a piece at the end of the left token and one at the start
        of the right token merge before either becomes part of its own token.
        Of equal pairs the first merges first.
        """
        answer = self.fits.get((left, right))
        if answer is None:
            if left:
                ranks, never = self.ranks, len(self.ranks)
                answer = self._fit("", right) and not any(
                    (rank := ranks.get((a, b), never)) < a_until and rank <= b_until and rank < never
                    for a, a_until in self._edge(left, True) for b, b_until in self._edge(right, False))
            else:
                answer = self.merged(self._symbols_of(right)) == [right]
            self.fits[left, right] = answer
        return answer

    def _encode_word(self, word: str) -> list[int]:
        text = "".join([self.symbols[b] for b in word.encode()]) + " "
        starts: list[list[tuple[int, str]]] = [[] for _ in text]
        for last, (length, token) in self.matcher.iter(text):
            starts[last + 1 - length].append((length, token))
        # Matches come by where they end, so each list runs from short to long.
        laid: list[tuple[int, str]] = []
        dead = bytearray(len(text) + 1)
        at, choice = 0, len(starts[0])
        chosen: list[int] = []
        while at < len(text):
            left = laid[-1][1] if laid else ""
            while choice:
                choice -= 1
                length, token = starts[at][choice]
                if not dead[at + length] and self._fit(left, token):
                    laid.append((length, token))
                    chosen.append(choice)
                    at += length
                    choice = len(starts[at]) if at < len(text) else 0
                    break
            else:
                dead[at] = 1
                length, _ = laid.pop()
                at -= length
                choice = chosen.pop()
        return [self.ids[token] for _, token in laid]

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Characters are lower-cased one by one: a final sigma is no special case.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.known.__getitem__, self.words.findall(text.lower())))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; a null is an empty text."""
        text = text or ""
        if self.special_text and self.special_text.search(text):
            parts = self.special_text.split(text)
            found = b"".join(np.array([self.special[p]], "<u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts))
        else:
            found = self._plain(text)
        return np.frombuffer(found, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the tokens with a space between any two, read from one table by offset."""
        if not len(ids):
            return b""
        begins, lengths = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]
        shift = begins - np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return self.pieces[np.repeat(shift, lengths) + np.arange(lengths.sum())][:-1].tobytes()


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class SharedCoder:
    """A coder that is sent as the vocabulary's text and built once in each Python worker.

    As a broadcast value it outlives a task, and so do the words it remembers.
    """

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary
        self.coder: Coder | None = None

    def get(self) -> Coder:
        if self.coder is None:
            self.coder = Coder(self.vocabulary)
        return self.coder


def shared_coder(spark: SparkSession, path: str | None = None) -> Broadcast[SharedCoder]:
    """The coder for a vocabulary file, for use as ``shared.value.get()`` in tasks."""
    return spark.sparkContext.broadcast(SharedCoder(vocabulary_text(path)))


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row of ``docs``; a null text has no ids.

    The file is read on the driver and sent along, so executors need no copy.
    Repeated rows come back repeated; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    shared = shared_coder(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.get()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [coder.encode(t.as_py()) for t in batch.column("text")]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decoded(encodings: DataFrame, path: str | None = None) -> DataFrame:
    """``encodings`` (``doc_id``, ``ids``) with the ``text`` that its ids stand for; null ids give an empty text."""
    shared = shared_coder(encodings.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.get()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [np.zeros(0, np.int64) if x.values is None else x.values.to_numpy() for x in batch.column("ids")]
                texts = pa.array([coder.decode(x).decode() for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), texts], ["doc_id", "ids", "text"])

    return encodings.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
