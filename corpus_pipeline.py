"""A training corpus from raw documents: filter, deduplicate, mask personal data and pack.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns packed token sequences. :func:`run` writes every
stage as Parquet below the shared folder, so a lost executor never repeats more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import jobs, near_duplicates, packing, personal_data, quality, toxicity
from touchline.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.judge(docs).where("kept").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model, trained on those with labels, calls toxic."""
    model = toxicity.fit(docs, jobs.read(spark, tables, "labels"))
    return toxicity.score(docs, model, into="toxic_score").where(F.col("toxic_score") < jobs.TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.keep_one(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the kind of each piece of personal data in its place."""
    text = personal_data.masked(F.col("text"), F.col("spans"))
    return (
        personal_data.find(docs)
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document, and their places in the training sequences."""
    return packing.pack(packing.cut_documents(docs, packing.read_tokenizer()), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``tables``."""
    docs, folder = jobs.read(spark, tables, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
