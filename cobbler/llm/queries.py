"""The operators applied to a folder of Parquet tables: ``documents``, ``pages``,
``embeddings`` and ``benchmark``. Each function takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.llm import (
    bundles, language, likelihood, lines, nearest, neighbours, overlap, packing, personal, resampling, segments, spelling, vectors,
)
from cobbler.llm.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in seekable web archives and read every record back."""
    scratch = Scratch(spark, "archives")
    pages = _table(spark, folder, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    index = scratch.keep(bundles.write_archives(pages, f"{scratch.root}/archives"))
    return bundles.read_records(index).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, in steps of 1/256."""
    rows = _table(spark, folder, "embeddings").where(nearest.usable("embedding"))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return nearest.top_inner_products(rows, rows.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return overlap.near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents: counts by kind of the strictly valid spans, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("found", personal.personal_spans(F.col("text"), personal.train(docs)))
    names = F.array(*map(F.lit, personal.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["base"])
    count = lambda k: F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == k))).cast("long")
    return docs.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)),
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the blocks of lines that an earlier document already has."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of one label with a cosine similarity of 0.93 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how well a network trained on all of them predicts its words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", likelihood.score(docs, likelihood.train(docs)).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different segmentations of every document, checked by decoding them again.

    Returns a row for each sample: its rank, number of pieces, a hash of its piece
    ids, log-probability, inclusion probability, whether it restores the text, and
    the piece ids.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ways = docs.select("doc_id", F.posexplode(segments.segment(docs)).alias("rank", "way"))
    return ways.select("doc_id", (F.col("rank") + 1).alias("rank"), "way.*")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of all documents by spelling, after making up an error in about every 199th."""
    scratch = Scratch(spark, "words")
    words = spelling.count_words(_table(spark, folder, "documents"), damage_every=199)
    return spelling.group_variants(scratch.keep(words)).select("word", "form", "root", "n", "n_near", "form_n")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found by cosine for every fiftieth vector."""
    rows = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
