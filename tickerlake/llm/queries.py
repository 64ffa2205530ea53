"""The corpus operators applied to the stored tables: functions of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per table, such as
``documents.parquet``. Every function works on the whole table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import bpe, fingerprints, html, jaccard, licenses, lines, mixing, negatives, neighbors, phrases, quality, secrets, warc
from tickerlake.llm.graph import scratch_path, shared_copy
from tickerlake.sources.tables import table_file


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, name))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the smallest id among its near copies: 90% of three-word runs shared."""
    groups = jaccard.ngram_jaccard_components(_table(spark, data_dir, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of the ids and of the decoded text."""
    shared = bpe.shared_coder(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.get()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn and share 150% of all words."""
    mix = mixing.mixture(_table(spark, data_dir, "documents"), weights=[3, 1, 2], percent=150, repeats=2)
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder and list the records read back from them."""
    folder = scratch_path(spark)
    archives = shared_copy(warc.write_archives(_table(spark, data_dir, "pages"), folder))
    return warc.read_archives(archives, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in every document by kind and list where they stand."""
    found = secrets.secret_spans(_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != "novel")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html.main_texts(_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; a fifth of the labels, told by ``held_out``, is not learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scores = quality.scored(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbors.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it, and compare them."""
    found = fingerprints.compared_with_edited(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.as_text(F.col("own")).alias("fingerprint"),
                        fingerprints.as_text(F.col("other")).alias("edited_fingerprint"), "near_edited", "near_next")


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that the documents state, with the best match of each."""
    return licenses.license_findings(_table(spark, data_dir, "documents"))


def recurring_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take lines that three or more documents share out of all but the newest of these."""
    kept = lines.without_recurring_lines(_table(spark, data_dir, "documents"), min_docs=3, min_chars=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"), longest=3, min_count=10, keep=2_000)


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, by inner products of components in whole 256ths.

    Every seventh vector moves on to the next of the ten labels, so that
    neighbours of another label exist in cleanly separated data, too.
    """
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("point"))
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0"), positives=5, negatives=3, low=50, high=95)
