"""End-to-end jobs over a folder of tables: each reads its tables, applies one operator and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    byte_bpe,
    fill_in_middle,
    language,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from touchline.session import run_folder

#: Hosts and paths that are decided by hand.
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)

#: The score from which a text counts as toxic.
TOXIC = 0.3


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality.judge(read(spark, tables, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed_rules",
    )


def language_identification(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of them."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the token sequences."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return packing.pack(packing.cut_documents(docs, packing.read_tokenizer()), "ids").select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_level_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read(spark, tables, "documents").select("doc_id", "text"), ranks).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of every document: those of one class are near copies of each other."""
    return near_duplicates.classes(read(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the path template it follows."""
    return url_filter.judge(read(spark, tables, "pages"), URL_RULES)


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document is, if it is one, and the licence notices it holds."""
    return licenses.scan(read(spark, tables, "documents")).select("doc_id", "digest", "license", "notices")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    found = vector_search.search(read(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.orderBy("query_id", "rank")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = personal_data.find(read(spark, tables, "documents")).drop("text")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [_count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(listed("base_spans").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed("spans").alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by a model that has seen the labels of three quarters of them."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, tables, "labels").where(_fold("doc_id", 4) != 2))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the corpus as token files in document order, and reads from them where every document lies."""
    folder = run_folder(spark, "token-files")
    token_files.write(read(spark, tables, "documents"), packing.read_tokenizer(), folder)
    return token_files.read(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def fill_in_middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the new and the restored text."""
    found = fill_in_middle.rearrange(read(spark, tables, "documents").select("doc_id", "text"))
    back = fill_in_middle.restore(F.col("fim.output"), F.col("fim.form"))
    return found.select(
        "doc_id",
        F.col("fim.units").cast("long").alias("n"),
        "fim.form",
        *(F.col(f"fim.{x}").cast("long").alias(x) for x in ("prefix_chars", "middle_chars")),
        F.sha2(F.col("fim.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )
