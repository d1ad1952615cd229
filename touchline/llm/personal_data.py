"""Personal data: exact formats first, then identifiers found by bootstrapped contextual extraction.

Email addresses, IP addresses, card numbers and phone numbers have formats that
regular expressions and checks decide. They also are the seeds of a search for others:

1. The pattern of a token is the word before it. A pattern is scored by how often a
   trusted entity of a kind follows it, out of all tokens that do.
2. Tokens of any form after patterns of high score and enough support are candidates.
   A candidate is trusted if a fair share of all its occurrences is there, which an
   ordinary word or number that happens to follow a pattern doesn't reach.
3. Trusted candidates lend support to further patterns. This repeats for a few rounds.

All steps are built-in expressions, joins and grouped sums. Only counts by word meet,
so a frequent word makes no large group; texts are read again only if a pattern passes.

Defined results: a null or empty text has no span; positions count code points from 0,
ends exclusive; spans of one kind never overlap; a result column replaces one of its name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.columns import fresh
from touchline.session import run_folder

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

# Each expression finds the leftmost longest runs in linear time: a match starts where a run of its first
# characters does (or where the last match ended), and never gives characters back.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?:\G|(?<![0-9]))[0-9]++(?:[\x20-][0-9]++)*+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Stands for an entity among the tokens of a text.
_ENTITY = "\x00"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the sum of digits a multiple of ten."""
    each = F.transform(F.reverse(F.split(digits, "")), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(each, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}$")


def _is_card(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(16, 19), _passes_luhn(_digits(value))).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


#: Kind, its runs, what every text that has one contains, and the check of a run.
_FORMATS = (
    ("email", _EMAIL, "@", None),
    ("ip", _IP, r"[0-9]\.[0-9]", _is_ip),
    ("card", _CARD, r"[0-9](?:[\x20-]?[0-9]){15}", _is_card),
    ("phone", _PHONE, r"\+[0-9]", _is_phone),
)


def _last_word(text: Column) -> Column:
    """The last word of a text, however long it is; empty if there is none."""
    return F.reverse(F.regexp_extract(F.reverse(text), r"^\s*+(\S++)", 1))


def _pattern(word: Column) -> Column:
    """The pattern of the entity after ``word``: the word in lower case and without outer punctuation."""
    start = F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]++", "")
    return F.reverse(F.regexp_replace(F.reverse(start), r"^[^\p{L}\p{N}]++", ""))


def _runs(text: Column, kind: str, pattern: str | Column, sign: str) -> Column:
    """Every match of ``pattern`` in order, with the length and the last word of the text before it."""
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.struct(F.length(x).alias("gap"), _last_word(x).alias("before")))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    runs = F.transform(
        F.filter(F.arrays_zip(gaps.alias("gaps"), values.alias("values")), lambda x: x["values"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), x["values"].alias("value"), x["gaps"]["gap"].alias("gap"), x["gaps"]["before"].alias("before")
        ),
    )
    none = F.array().cast("array<struct<kind:string,i:int,value:string,gap:int,before:string>>")
    return F.when(text.rlike(sign), runs).otherwise(none)


def _any_of(values: Column) -> Column:
    """A regular expression for the whole tokens in the array ``values``."""
    quoted = F.transform(values, lambda x: F.concat(F.lit(r"\Q"), F.replace(x, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit(r"(?<!\S)(?:"), F.array_join(quoted, "|"), F.lit(r")(?!\S)"))


def occurrences(docs: DataFrame, text: str, key: str, tokens: str | None = None) -> DataFrame:
    """(key, digest, kind, start, end, value, pattern) of all entities by format, and of the tokens (no kind) that column ``tokens`` lists.

    Matches leave their text as rows, so places are running sums over a text's
    matches, however many there are.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    runs = [_runs(body, kind, p, sign) for kind, p, sign, _ in _FORMATS]
    runs = F.concat(*runs, *([_runs(body, "", _any_of(F.col(tokens)), r"\S")] if tokens else []))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"), runs.alias("runs")
    )
    # Spark would match every text twice for a plain explode: first to see whether it has a run at all.
    rows = rows.select("row", "key", "digest", F.explode_outer("runs").alias("x")).where("x is not null").select("row", "key", "digest", "x.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int")
    rows = rows.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    checked = F.lit(True)
    for kind, _, _, check in _FORMATS:
        if check is not None:
            checked = F.when(F.col("kind") == kind, check(F.col("value"))).otherwise(checked)
    rows = rows.where(checked)
    entity = F.col("kind") != ""
    by_place = Window.partitionBy("row").orderBy("start", F.col("kind") == "")
    last = F.max(F.when(entity, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(entity, F.col("start"))).over(by_place.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(last, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    rows = rows.withColumn("free", free).where(entity | F.col("free"))
    return rows.select("key", "digest", "kind", "start", "end", "value", _pattern(F.col("before")).alias("pattern"))


def _signed(text: Column, pattern: str, sign: str, check: Callable[[Column], Column] | None) -> Column:
    """``text`` with one sign for each entity of a format."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))

    def piece(x: Column) -> Column:
        entity = x["value"].isNotNull() if check is None else check(x["value"])
        return F.concat(x["gap"], F.when(entity, f" {_ENTITY} ").otherwise(F.coalesce(x["value"], F.lit(""))))

    return F.when(text.rlike(sign), F.array_join(F.transform(pieces, piece), "")).otherwise(text)


def _tokens(docs: DataFrame, text: str) -> DataFrame:
    """(digest, tokens) of every text: its tokens in order, with one sign for each entity."""
    plain = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_ENTITY), F.lit(" "))
    signed = docs.select(F.xxhash64(text).alias("digest"), plain.alias("text"))
    for _, pattern, sign, check in _FORMATS:
        signed = signed.withColumn("text", _signed(F.col("text"), pattern, sign, check))
    return signed.select("digest", F.filter(F.split("text", r"\s+", -1), lambda x: x != "").alias("tokens"))


def discovered(
    docs: DataFrame, text: str, key: str, found: DataFrame, folder: str,
    rounds: int = 3, least_score: float = 0.8, least_support: int = 10, least_share: float = 0.1,
) -> DataFrame:
    """Occurrences of the tokens that their contexts give a kind, with that kind; ``found`` has the entities by format."""
    spark = docs.sparkSession
    # Every round reads the tokens again; texts are cut into them once.
    _tokens(docs, text).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    places = tokens.select("tokens", F.size("tokens").alias("size")).select("size", F.posexplode("tokens").alias("at", "word"))
    followed = F.count_if(F.col("at") < F.col("size") - 1).alias("followed")
    words = places.groupBy("word").agg(F.count("*").alias("n"), followed).withColumn("pattern", _pattern(F.col("word")))
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    every = words.where("pattern != ''").groupBy("pattern").agg(F.sum("followed").alias("every"))
    follows = F.arrays_zip(F.col("tokens").alias("word"), F.slice("tokens", 2, F.size("tokens")).alias("value"))
    pairs = tokens.select(F.explode(follows).alias("x")).select("x.*").where(F.col("value") != _ENTITY)
    found.where("pattern != ''").groupBy("pattern", "kind").agg(F.count("*").alias("n")).write.parquet(f"{folder}/support")
    support = spark.read.parquet(f"{folder}/support")

    trusted, good = None, support
    for step in range(rounds):
        score = F.col("n") / F.col("every")
        patterns = good.where(F.col("n") >= least_support).join(every, "pattern").where(score >= least_score)
        # The score is over a half, so each pattern has one kind.
        words.join(patterns.select("pattern", "kind"), "pattern").select("word", "kind").write.parquet(f"{folder}/before-{step}")
        before = spark.read.parquet(f"{folder}/before-{step}")
        if before.isEmpty():
            break
        near = pairs.join(before, "word").groupBy("value", "kind").agg(F.count("*").alias("near"))
        near = near.join(words.select(F.col("word").alias("value"), "n"), "value").where(F.col("near") >= least_share * F.col("n"))
        near.groupBy("value").agg(F.max_by("kind", F.struct("near", "kind")).alias("kind")).write.parquet(f"{folder}/trusted-{step}")
        trusted = spark.read.parquet(f"{folder}/trusted-{step}")
        if trusted.isEmpty():
            return found.limit(0)
        if step + 1 < rounds:
            lent = pairs.join(trusted, "value").groupBy("word", "kind").agg(F.count("*").alias("n"))
            lent = lent.select(_pattern(F.col("word")).alias("pattern"), "kind", "n").where("pattern != ''")
            good = support.unionByName(lent).groupBy("pattern", "kind").agg(F.sum("n").alias("n"))
    if trusted is None:
        return found.limit(0)
    held = tokens.select("digest", F.explode("tokens").alias("value")).join(trusted.select("value"), "value")
    holders = held.groupBy("digest").agg(F.collect_set("value").alias("values"))
    # Few texts hold such a token: what is written is often small enough to find them without shuffling the texts.
    holders.write.parquet(f"{folder}/holders")
    holders = spark.read.parquet(f"{folder}/holders")
    own, listed = fresh(docs.columns, "text_digest", "listed_tokens")
    held = docs.withColumn(own, F.xxhash64(text)).join(holders.toDF(own, listed), own)
    return occurrences(held, text, key, listed).where("kind = ''").drop("kind").join(trusted, "value")


def find(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``base_spans`` (by format) and ``spans`` (all): arrays of kind, start, end, by kind as listed, then start."""
    spark = docs.sparkSession
    folder = run_folder(spark, "personal_data")
    occurrences(docs, text, key).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    others = discovered(docs, text, key, found, folder).withColumn("base", F.lit(False))
    every = found.withColumn("base", F.lit(True)).unionByName(others)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("at")
    span = F.struct(place, "start", "end", "kind")
    own_key, own_digest = fresh(docs.columns, "span_key", "span_digest")
    # Rows that repeat a key and text repeat their spans: a set has each once.
    spans = every.groupBy(F.col("key").alias(own_key), F.col("digest").alias(own_digest)).agg(
        F.array_sort(F.collect_set(F.when(F.col("base"), span))).alias("base_spans"), F.array_sort(F.collect_set(span)).alias("spans")
    )
    # Few texts have a span, so what is written is often small enough to join without shuffling the texts.
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    (own_hash,) = fresh([*docs.columns, own_key, own_digest], "text_hash")
    kept = docs.withColumn(own_hash, F.xxhash64(text)).drop("base_spans", "spans")
    same = F.col(key).eqNullSafe(F.col(own_key)) & (F.col(own_hash) == F.col(own_digest))

    def listed(name: str) -> Column:
        bare = F.transform(name, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
        return F.coalesce(bare, F.array())

    return kept.join(spans, same, "left").drop(own_key, own_digest, own_hash).withColumns({c: listed(c) for c in ("base_spans", "spans")})


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` as its kind in angle brackets; of spans that overlap the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), -x["end"], x["kind"].alias("kind"), x["end"].alias("end"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(F.concat(gap, F.lit("<"), x["kind"], F.lit(">"))))
        return F.when(x["start"] < state["at"], state).otherwise(F.struct(x["end"].alias("at"), parts.alias("parts")))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, begin, step, finish))
