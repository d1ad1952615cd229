"""Near-duplicate classes by ProbMinHash, banding and exact verification.

1. Equal texts share one representative, the document of the smallest key.
2. Each representative's weighted word shingles are sketched: every shingle sends
   points of a Poisson process, at a rate of its weight, to random slots, and each
   slot keeps its earliest visitor. Points later than every slot's visitor are never
   drawn. Two sketches agree in a slot with the probability Jaccard similarity.
3. Documents that agree in all slots of a band meet in a bucket. Each is compared with
   the bucket's best-connected member, which settles most groups of copies.
4. Buckets that still hold several classes are searched to the end. At a similarity of
   0.8, the shingles of two texts can only miss each other within the rarest fifth of each
   set, so documents meet again under their rarest shingles: first with the best-connected
   one, then with all of other classes, as long as their places in both orders and the
   sizes of their sets allow a link. Every link within a bucket is found, while texts that
   only share common passages never meet.
5. A pair is linked if the Jaccard similarity of its shingle sets is high enough.

Defined results: texts without a word (or null) are alone in their class, even if
they are equal; keys should be unique and not null, rows with a null key have no
class; rows of one key that repeats get the class of one of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from touchline.llm.graph import components
from touchline.llm.shingles import mixed, word_shingles
from touchline.session import run_folder

BANDS, ROWS = 32, 6
#: About so many members of a bucket meet its leftover documents in one block.
BLOCK = 500


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, slots: int) -> np.ndarray:
    """For each slot the element whose point arrives first; empty for no elements."""
    if not len(elements):
        return elements
    earliest, owner = np.full(slots, np.inf), np.zeros(slots, np.uint64)
    clock = np.zeros(len(elements))
    # So many points in all usually fill every slot; how they are portioned doesn't change them.
    portion = max(1, int(slots * (np.log(slots) + 1) / len(elements)))
    drawn = 0
    while len(elements):
        turns = np.arange(drawn + 1, drawn + portion + 1, dtype=np.uint64)
        bits = mixed(elements[:, None] + turns * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((bits >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weights[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        clock = times[:, -1]
        slot = (mixed(bits) % np.uint64(slots)).astype(np.int64).ravel()
        times = times.ravel()
        before = earliest.copy()
        np.minimum.at(earliest, slot, times)
        won = np.flatnonzero((times == earliest[slot]) & (times < before[slot]))
        owner[slot[won]] = elements[won // portion]
        going = clock < earliest.max()
        elements, weights, clock = elements[going], weights[going], clock[going]
        drawn += portion
    return owner


def band_keys(text_shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The bucket of each band, and the number of different shingles; a shingle that repeats weighs more, by the logarithm of its count."""
    elements, counts = np.unique(text_shingles, return_counts=True)
    owners = prob_min_hash(elements, 1 + np.log(counts), BANDS * ROWS)
    keys = np.arange(BANDS if len(owners) else 0, dtype=np.uint64)
    for row in owners.reshape(-1, ROWS).T if len(owners) else ():
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64), len(elements)


@F.pandas_udf(StructType().add("bands", ArrayType(LongType())).add("size", LongType()))
def _bands(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([band_keys(x) for x in word_shingles(texts)], columns=["bands", "size"])


@F.pandas_udf(ArrayType(LongType()))
def _shingle_set(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(x).view(np.int64) for x in word_shingles(texts)], dtype=object)


def _reaches(both: Column, size: Column, other_size: Column, least: float) -> Column:
    """Whether sets of these sizes that share ``both`` elements are similar enough."""
    return both / (size + other_size - both) >= least


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("set").alias(f"{c}_set")) for c in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    alike = _reaches(both, F.size("a_set"), F.size("b_set"), least)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _to_centres(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a bucket with the one that meets most others; members of its class are left out."""
    fame = met.groupBy("bucket").agg(F.count("*").alias("n")).join(met.select("bucket", "id"), "bucket")
    fame = fame.groupBy("id").agg(F.sum("n").alias("fame"))
    best = F.max(F.struct("fame", "id", "root")).alias("best")
    centres = met.join(fame, "id").groupBy("bucket").agg(best)
    centres = centres.select("bucket", F.col("best.id").alias("other"), F.col("best.root").alias("other_root"))
    return _ordered(met.join(centres, "bucket").where("root != other_root"))


def _classed(met: DataFrame, roots: DataFrame) -> DataFrame:
    """``met`` with the class of each document, which is its own id until it has a link."""
    tops = roots.select("id", F.col("root").alias("top"))
    return met.drop("root").join(tops, "id", "left").withColumn("root", F.coalesce("top", "id")).drop("top")


def _mixed(met: DataFrame) -> DataFrame:
    """The rows of buckets that hold several classes."""
    several = met.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return met.join(several.select("bucket"), "bucket")


def _rare(mixed_: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(bucket, id, size, at) of the shingles that must be shared with any similar text, ``at`` being their place from the rarest.

    Shingles that only one document has come first and need no bucket.
    """
    held = sets.join(mixed_.select("id").distinct(), "id")
    each = held.select("id", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    listed = each.join(common, "shingle").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    placed = listed.select("id", "size", F.size("common").alias("shared"), F.posexplode("common").alias("place", "x"))
    placed = placed.select(F.col("x.shingle").alias("bucket"), "id", "size", (F.col("size") - F.col("shared") + F.col("place")).alias("at"))
    return placed.where(_reaches(F.col("size") - F.col("at"), F.col("size"), F.col("size") - F.col("at"), least))


def _unmet(met: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that share a bucket but no class, and that places and set sizes allow to be similar.

    One of a pair is outside the bucket's largest class. Those documents meet the
    members block by block, so a large bucket is shared out between tasks.
    """
    parts = met.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    parts = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.count("*").alias("parts"), F.max_by("root", F.struct("n", "root")).alias("main"))
    blocks = F.ceil(F.col("n") / BLOCK)
    named = met.join(parts.where("parts > 1").select("bucket", "main", blocks.alias("blocks")), "bucket")
    members = named.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("main", "blocks")
    others = named.where("root != main").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        *(F.col(c).alias(f"other_{c}" if c != "id" else "other") for c in ("id", "size", "at", "root")),
    )
    most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    possible = _reaches(most, F.col("size"), F.col("other_size"), least)
    return _ordered(members.join(others, ["bucket", "block"]).where((F.col("root") != F.col("other_root")) & possible))


def classes(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """(key, class_id) for every document: the smallest key of its class, linked by a similarity of ``least``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")

    def stage(rows: DataFrame, name: str) -> DataFrame:
        # What is written has a known size, so Spark joins small tables without shuffling the texts.
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.sha2("text", 256)))
    digests = stage(texts.select("id", digest.alias("digest")), "digests")
    first = digests.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    first = stage(first.where("n > 1").select("digest", "first"), "first")
    copies = stage(digests.join(first, "digest").select("id", "first").distinct(), "copies")
    own = texts.where(digest.isNotNull()).join(copies.where("id != first"), "id", "left_anti")

    bands = stage(own.select("id", _bands("text").alias("x")).select("id", "x.*"), "bands")
    met = bands.select("id", "size", F.explode("bands").alias("bucket"))
    shared = stage(met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared")
    met = stage(met.join(shared, "bucket").withColumn("root", F.col("id")), "met")
    ids = stage(met.select("id").distinct(), "ids")
    sets = stage(own.join(ids, "id").groupBy("id").agg(F.min("text").alias("text")).select("id", _shingle_set("text").alias("set")), "sets")

    def roots_with(pairs: DataFrame, step: int) -> DataFrame:
        _verified(pairs, sets, least).write.parquet(f"{folder}/links/step={step}")
        return components(spark.read.parquet(f"{folder}/links").select("a", "b"), f"{folder}/components-{step}")

    roots = roots_with(_to_centres(met), 0)
    rare = stage(_rare(_mixed(_classed(met, roots)), sets, least), "rare")
    roots = roots_with(_to_centres(_classed(rare, roots)), 1)
    roots = roots_with(_unmet(_classed(rare, roots), least), 2)

    found = digests.select("id").join(copies, "id", "left").select("id", F.coalesce("first", "id").alias("first"))
    tops = roots.select(F.col("id").alias("first"), "root")
    return found.join(tops, "first", "left").select(F.col("id").alias(key), F.coalesce("root", "first").alias("class_id"))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """``docs`` without all but the first document of each class; rows with a null key stay."""
    others = f"{run_folder(docs.sparkSession, 'near_duplicates')}/others"
    classes(docs, text, key, least).where(F.col("class_id") != F.col(key)).select(key).write.parquet(others)
    return docs.join(docs.sparkSession.read.parquet(others), key, "left_anti").select(docs.columns)
