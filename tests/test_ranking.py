from __future__ import annotations

from pyspark.sql import functions as F

from touchline.operators.ranking import global_row_number, row_number_within, top_n


def _rows():
    # one hot group holding most rows, a few small groups and a NULL group
    rows = [("hot", i % 7, i) for i in range(900)]
    rows += [("a", 0, 3), ("a", 0, 1), ("b", 2, 2), (None, 1, 5), (None, 0, 9)]
    return rows


def _brute(rows, by_group):
    out = {}
    groups = {}
    for g, k, v in rows:
        groups.setdefault(g if by_group else "all", []).append((k, v, g))
    for members in groups.values():
        for i, (k, v, g) in enumerate(sorted(members), start=1):
            out[(g, k, v)] = i
    return out


def test_numbering_within_groups_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(8)
    got = row_number_within(df, ["g"], [F.col("k"), F.col("v")], "rank").collect()
    assert {(r["g"], r["k"], r["v"]): r["rank"] for r in got} == _brute(rows, True)
    assert len(got) == len(rows)


def test_global_numbering_matches_brute_force(spark):
    rows = [(g or "", k, v) for g, k, v in _rows()]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(8)
    got = global_row_number(df, [F.col("k"), F.col("v"), F.col("g")], "rank").collect()
    want = {key: i for i, key in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])), start=1)}
    assert {(r["g"], r["k"], r["v"]): r["rank"] for r in got} == want


def test_top_n_keeps_first_rows_and_handles_zero(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "v int").repartition(4)
    assert [r["v"] for r in top_n(df, [F.col("v").desc()], 3).orderBy("rank").collect()] == [49, 48, 47]
    assert top_n(df, [F.col("v")], 0).count() == 0
