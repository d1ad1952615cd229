"""Operators on texts, each against a plain restatement of its result; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, language, licenses, near_duplicates, packing, personal_data, quality, toxicity
from touchline.llm.wordcache import WordCache

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "one two three four five six seven eight nine ten"
ODD = [None, "", " \n\t", "word", "é𝄞 ñ", LINE, f"{LINE}\n{LINE}\n\nx # $ |", "na " * 3000, "x" * 5000, f"a  b \n c\x0bd {LINE}"]


@pytest.fixture
def docs(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int")


@pytest.fixture
def none(docs):
    return docs.where("doc_id < 0")


def _by_id(df, *cols):
    return {r["doc_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def _counts(text):
    words = WORD.findall(text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {k for found in places.values() if len(found) > 1 for i in found for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_a_plain_count(docs, none):
    got = _by_id(quality.judge(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {i: _counts(text) for i, text in enumerate(ODD)}
    assert quality.judge(none).count() == 0
    assert {r["kept"] for r in quality.judge(docs, rules=()).collect()} == {True}


def test_byte_level_ids_equal_those_of_another_encoder(docs, none):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = _by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks), "ids", "decoded")
    for i, text in enumerate(ODD):
        assert got[i][0] == other.encode_ordinary(text or "") and bytes(got[i][1]) == (text or "").encode()
    assert byte_bpe.encode(none, ranks).count() == 0
    pick = random.Random(3)
    words = list({bytes(pick.choice(b"abenst ") for _ in range(pick.randint(1, 40))) for _ in range(500)})
    merged = [np.frombuffer(x, "<i4").tolist() for x in byte_bpe.Merger(ranks)(words)]
    assert merged == [byte_bpe.merge_long(w, ranks) for w in words]


def test_every_token_is_packed_once_without_gaps(docs, none):
    tokenizer = packing.read_tokenizer()
    encoder = packing.Encoder(tokenizer)
    rows = packing.pack(packing.cut_documents(docs, tokenizer)).collect()
    sequences = {}
    for i, text in enumerate(ODD):
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        ids = encoder.whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*ids, packing.END]
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for found in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(found))]
        assert [offset for offset, _ in sorted(found)] == ends[:-1] and ends[-1] <= packing.SEQUENCE
    assert packing.pack(packing.cut_documents(none, tokenizer)).count() == 0


def test_near_copies_share_a_class(spark, none):
    pick = random.Random(5)
    base = [f"w{pick.randint(0, 999)}" for _ in range(300)]
    near = [*base[:150], "changed", *base[151:]]
    half = [*base[:150], *(f"v{pick.randint(0, 999)}" for _ in range(150))]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(half), None, None, "", "short text", "short text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _by_id(near_duplicates.classes(docs), "class_id") == {i: (c,) for i, c in enumerate([0, 0, 0, 3, 4, 5, 6, 7, 7])}
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one(docs).collect()) == [0, 3, 4, 5, 6, 7]
    assert near_duplicates.classes(none).count() == 0


def test_edits_of_edits_share_a_class(spark):
    pick = random.Random(1)
    texts = [[f"g1w{pick.randint(0, 9999)}" for _ in range(300)]]
    while len(texts) < 300:
        copy = list(pick.choice(texts))
        for i in pick.sample(range(300), pick.choice((5, 6))):
            copy[i] = f"g1w{pick.randint(0, 9999)}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.classes(docs).collect()} == {0}


def test_sketches_estimate_weighted_similarity():
    a, b = np.arange(1, 901, dtype=np.uint64), np.arange(101, 1001, dtype=np.uint64)
    ones = np.ones(900)
    same = near_duplicates.prob_min_hash(a, ones, 4000) == near_duplicates.prob_min_hash(b, ones, 4000)
    assert abs(same.mean() - 0.8) < 0.03


def test_formats_are_found_at_their_places(spark, none):
    text = "é𝄞 a.b@mail.example.com_x@y.zz, 10.0.0.1 999.1.1.1 or 4111 1111 1111 1111 +1 (202) 555-0143 +12"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (None, text)], "doc_id long, text string")
    rows = personal_data.find(docs).collect()
    assert len(rows) == 4
    for r in rows:
        found = [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["base_spans"]]
        assert found == ([] if r["text"] is None else [
            ("email", "a.b@mail.example.com"), ("email", "_x@y.zz"), ("ip", "10.0.0.1"),
            ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")])
    masked = personal_data.find(docs.limit(1)).select(personal_data.masked(F.col("text"), F.col("spans"))).first()[0]
    assert masked == "é𝄞 <email><email>, <ip> 999.1.1.1 or <card> <phone> +12"
    assert personal_data.find(none).count() == 0


def test_contexts_of_known_entities_find_unknown_ones(spark):
    rows = [(i, f"please mail user{i}@example.com now") for i in range(30)] + [(99, "please mail user99(at)example now")]
    found = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 99").first()
    assert [tuple(s) for s in found["spans"]] == [("email", 12, 29)] and found["base_spans"] == []


def test_contexts_find_identifiers_of_any_form_but_no_ordinary_words(spark):
    # Made-up addresses.
    texts = [f"please mail user{i}@example.com now" for i in range(40)] + [f"write to user{i}@example.com" for i in range(20)]
    texts += ["going to town"] * 60 + ["back to 2019", "please mail now", "please mail jane(at)example now"]
    rows = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["text"][s["start"] : s["end"]] for r in rows for s in r["spans"] if s not in r["base_spans"]}
    assert found == {"jane(at)example"}


def test_licences_are_known_in_any_layout(spark, none):
    mit = licenses.KNOWN[0][0]
    texts = ["Copyright (c) 2001 Nobody\n\n" + mit.upper().replace("\n", "\n\n * "), "Some text\nReleased under the MIT Licence\nmore", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _by_id(licenses.scan(docs), "license", "notices") == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, [])}
    assert licenses.scan(none).count() == 0


def test_full_texts_of_each_licence_family(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    texts = {name: Path("/usr/share/common-licenses", file).read_text() for file, name in files.items()}
    texts["MIT"] = "The MIT License (MIT)\n\nCopyright (c) 2001 Nobody\n\n" + licenses.KNOWN[0][0]
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert _by_id(licenses.scan(docs), "license") == {name: (name,) for name in texts}


def _labelled(spark, sf001):
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", fold)


def test_languages_of_unseen_texts(spark, sf001, docs):
    rows = _labelled(spark, sf001)
    model = language.fit(rows.where("not held_out"))
    right = language.predict(rows, model).where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert _by_id(language.predict(docs, model), "lang_pred", "score")[0] == ("und", 0.0)
    assert {r["lang_pred"] for r in language.predict(docs, language.fit(rows.limit(0))).collect()} == {"und"}


def test_toxic_texts_score_higher(spark, docs):
    pick = random.Random(7)
    words = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows = [(i, " ".join([*pick.sample(words, 30), *(["moron"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    unseen = toxicity.score(table.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in unseen)
    assert len(_by_id(toxicity.score(docs, model), "score")) == len(ODD)
    nothing = toxicity.fit(table.limit(0).select("doc_id", "text"), table.limit(0).select("doc_id", "toxic"))
    assert max(x for (x,) in _by_id(toxicity.score(docs, nothing), "score").values()) < 1e-6


def test_digest_of_an_empty_text_is_null(docs):
    known = hashlib.sha256(licenses.canonical(LINE).encode()).hexdigest()
    got = _by_id(licenses.scan(docs), "digest")
    assert got[0] == (None,) and got[5] == (known,)


def _spans(text):
    """Kind, start and end of all formats, by a search from left to right in Python."""

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (form, check) in formats.items() for m in re.finditer(form, text) if check(m.group())]


def test_formats_match_a_plain_search(spark):
    # Made-up numbers and addresses, cut from pieces that often form them.
    pick = random.Random(11)
    pieces = ["4111111111111111", "4111 1111 1111 1111", "a@b.c", "@", ".", "-", " ", "+1", "(202)", "555-0143", "10.0.0.1", "256", "é𝄞", "x", "\n", "0", "+"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 14))) for _ in range(3000)]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {i: [tuple(s) for s in spans] for i, (spans,) in _by_id(found, "base_spans").items()} == dict(enumerate(map(_spans, texts)))


def test_long_words_are_whole_patterns(spark):
    # Made-up addresses after a word that is longer than most lines.
    word = "mail" * 30
    texts = [f"{word} user{i}@example.com now" for i in range(40)] + [f"{word} jane(at)example now"]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 40").first()
    assert [tuple(s) for s in found["spans"]] == [("email", 121, 136)]


def test_packing_keeps_columns_of_any_name(spark):
    rows = [(i, 17 + i % 700, f"r{i}", i, -i) for i in range(500)]
    pieces = spark.createDataFrame(rows, "size long, length long, rank string, task long, place long")
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:5] for r in packed.collect()) == rows


@pytest.mark.parametrize("lengths", [[17] * 6000, [700] * 600, [1200] * 600, [1 + i * 37 % 2048 for i in range(2000)]])
def test_sequences_have_little_padding(spark, lengths):
    ids = [np.arange(i, i + n, dtype="<u4").tobytes() for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame([(i, 5, n, x) for i, (n, x) in enumerate(zip(lengths, ids))], "doc_id long, start long, length long, ids binary")
    found, used = {}, {}
    for r in packing.pack(pieces, "ids").collect():
        assert len(r["ids"]) == 4 * r["length"] > 0
        found.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, parts in found.items():
        assert [start for start, _ in sorted(parts)] == [5 + sum(len(x) // 4 for _, x in sorted(parts)[:k]) for k in range(len(parts))]
        assert b"".join(x for _, x in sorted(parts)) == ids[i]
    for parts in used.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        assert sum(n for _, n in parts) <= packing.SEQUENCE
    assert len(found) == len(lengths) and sum(lengths) / len(used) / packing.SEQUENCE > 0.95


def test_lengths_are_rounded_up_with_the_least_loss():
    demand = np.zeros(packing.SEQUENCE + 1, np.int64)
    demand[[10, 11, 20, 2048]] = 5, 1, 3, 1
    sizes = packing.round_lengths(demand, 3)
    assert sizes[[10, 11, 20, 2048]].tolist() == [11, 11, 20, 2048]
    assert packing.round_lengths(demand)[[10, 11, 20, 2048]].tolist() == [10, 11, 20, 2048]


def test_only_listed_tokens_leave_their_text(spark):
    # Made-up identifiers; one holds the end sign of a quoted expression.
    text = r"é𝄞 a.b a.b, axb a\Eb 10.0.0.1 a.b"
    docs = spark.createDataFrame([(1, text, ["a.b", r"a\Eb", "a"])], "doc_id long, text string, listed array<string>")
    found = personal_data.occurrences(docs, "text", "doc_id", "listed").where("kind = ''").collect()
    assert sorted((r["start"], r["value"]) for r in found) == [(3, "a.b"), (16, r"a\Eb"), (30, "a.b")]
    assert all(text[r["start"] : r["end"]] == r["value"] for r in found)


def test_sequences_are_dealt_without_python_workers(spark):
    pieces = spark.range(100).select((F.col("id") % 7 + 1).alias("length"), F.monotonically_increasing_id().alias("piece"))
    dealt = packing._dealt(pieces, cut=True)
    assert "Python" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.select("piece").distinct().count() == 100


def test_words_are_looked_up_once_and_outlive_a_turn():
    asked = []

    def encode(words):
        asked.extend(words)
        return [w.encode() for w in words]

    words = WordCache(encode, most=1)
    for _ in range(2):
        assert b"".join(map(words.__getitem__, ["a", "b", "a"])) == b"aba"
        words.turn()
    assert sorted(asked) == ["a", "b"]
