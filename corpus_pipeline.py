"""Turns raw documents into packed training sequences.

Each stage is a function of (session, documents, folder of tables). ``run`` writes
every stage's result to the shared folder and gives it to the next one, so a stage
that fails or loses an executor starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.llm import language, lines, overlap, packing, personal
from cobbler.llm.scratch import Scratch


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and its length, keeping the order of the columns."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages learnt from the labelled ones; label the rest."""
    found = F.array(language.identify(docs, language.train(docs)))
    accepted = F.explode(F.filter(found, lambda x: x["accepted"]))  # a filter after the column would predict every text twice
    return docs.withColumn("__found", accepted).withColumn("lang", F.coalesce("lang", "__found.lang")).drop("__found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line blocks that an earlier document has, and documents that nothing is left of."""
    found = lines.remove_repeated_lines(docs)
    found = found.where(~((F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S"))).drop("removed_lines")
    return _with_text(found, F.col("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once.

    Rows that repeat a document's id and text are dropped, and so are rows without an
    id whose text another row has.
    """
    others = Scratch(spark, "near-duplicates-dropped").keep(overlap.near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct())
    coded = docs.withColumn("__text", F.md5("text"))
    named, nameless = coded.where("doc_id is not null"), coded.where("doc_id is null").dropDuplicates(["__text"])
    nameless = nameless.join(named.select("__text").distinct(), "__text", "left_anti")
    kept = named.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "__text"])
    return kept.select(docs.columns).unionByName(nameless.select(docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = docs.withColumn("found", personal.personal_spans(F.col("text"), personal.train(docs)))
    return _with_text(found, personal.masked(F.col("text"), F.col("found"))).drop("found")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048, with the token ids."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
