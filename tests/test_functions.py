"""Column helpers and small operators."""

from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.functions.numeric import pct_text, round_half_away
from huarache.functions.status import canonical_status, is_known_status, is_pending
from huarache.functions.text import fold_ci_ai, joined_name, like_ci_ai, strict_name
from huarache.operators.grouping import best_per_group, ordered_distinct_join, sorted_struct_list, top_per_group
from huarache.plans.integrity import apply_column_defaults


def test_round_half_away_is_exact_with_signs(spark):
    rows = [(1, 8), (-1, 8), (1, -8), (5, 2000), (2, 3), (0, 5), (1, 0), (None, 3), (9999, 10000000)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.r for r in df.select(round_half_away("n", "d", 2).alias("r")).collect()]
    assert got == [D("0.13"), D("-0.13"), D("-0.13"), D("0.00"), D("0.67"), D("0.00"), None, None, D("0.00")]
    got4 = [r.r for r in df.select(round_half_away(F.col("n") * 100, "d", 4).alias("r")).collect()]
    assert got4[3] == D("0.2500") and got4[8] == D("0.1000")


def test_pct_text_keeps_two_decimals(spark):
    df = spark.createDataFrame([(D("12.5"),), (D("0"),), (D("100"),)], "v decimal(10,2)")
    assert [r.p for r in df.select(pct_text("v").alias("p")).collect()] == ["12.50%", "0.00%", "100.00%"]


def test_status_spelling(spark):
    df = spark.createDataFrame([(" confirmado",), ("EN CAMINO ",), (None,), ("Extraviado",)], "s string")
    rows = df.select(
        canonical_status("s").alias("c"),
        canonical_status("s", keep_unknown=True).alias("k"),
        is_known_status("s").alias("known"),
        is_pending("s").alias("pending"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Confirmado", "Confirmado", True, False),
        ("En camino", "En camino", True, False),
        ("Pendiente", "Pendiente", None, True),
        (None, "Extraviado", False, False),
    ]


def test_folding_and_matching(spark):
    decomposed = "Pen\u0303a"  # made up: Peña written with a combining tilde
    df = spark.createDataFrame([("Peña",), ("PENA",), (decomposed,), ("Ñandú Botín",), ("pena ",)], "t string")
    assert [r.f for r in df.select(fold_ci_ai("t").alias("f")).collect()] == ["pena", "pena", "pena", "nandu botin", "pena "]
    assert df.filter(like_ci_ai("t", "BOTIN")).count() == 1
    assert df.filter(like_ci_ai("t", "p_na")).count() == 4
    assert df.filter(like_ci_ai("t", "")).count() == 5
    assert df.filter(like_ci_ai("t", None)).count() == 0


def test_names(spark):
    df = spark.createDataFrame([("Ana", "", None), ("Ana", "Ruiz", "Paz")], "a string, b string, c string")
    rows = df.select(joined_name("a", "b", "c").alias("j"), strict_name("a", "b", "c").alias("s")).collect()
    assert [tuple(r) for r in rows] == [("Ana ", None), ("Ana Ruiz Paz", "Ana Ruiz Paz")]


def test_group_shapes(spark):
    df = spark.createDataFrame(
        [(1, 2, "Norte", 5), (1, 1, "Sur", 7), (1, 2, "Norte", 7), (2, 3, "Este", 1)], "g long, k long, v string, m long"
    )
    joined = {r.g: r.s for r in df.groupBy("g").agg(ordered_distinct_join("k", "v", "; ").alias("s")).collect()}
    assert joined == {1: "Sur; Norte", 2: "Este"}
    lists = {r.g: [tuple(x) for x in r.l] for r in df.groupBy("g").agg(sorted_struct_list("m", "v").alias("l")).collect()}
    assert lists[1] == [(5, "Norte"), (7, "Norte"), (7, "Sur")]
    best = sorted((r.g, r.k) for r in best_per_group(df, ["g"], "m").collect())
    assert best == [(1, 1), (1, 2), (2, 3)]
    top = sorted((r.g, r.rank, r.m) for r in top_per_group(df, ["g"], [F.col("m").desc(), F.col("k")], 2).collect())
    assert top == [(1, 1, 7), (1, 2, 7), (2, 1, 1)]


def test_column_defaults_fill_only_omitted_columns(spark):
    schema = T.StructType([T.StructField("po_id", T.LongType()), T.StructField("status", T.StringType()), T.StructField("note", T.StringType())])
    df = spark.createDataFrame([(1,), (2,)], "po_id long")
    rows = apply_column_defaults(df, {"status": "Pendiente"}, schema).collect()
    assert [tuple(r) for r in rows] == [(1, "Pendiente", None), (2, "Pendiente", None)]
    given = spark.createDataFrame([(3, None)], "po_id long, status string")
    assert apply_column_defaults(given, {"status": "Pendiente"}, schema).first().status is None


def test_accents_of_every_letter_and_backslashes(spark):
    names = ["Škoda Žižka", "ĂNCĂ Őrség", "Ệ ά Ё", r"t\i 50%", "S\u030ckoda"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    for name in names:
        assert name in [r.t for r in df.where(like_ci_ai("t", name)).collect()]
    assert df.where(like_ci_ai("t", "skoda")).count() == 2
    assert [r.t for r in df.where(like_ci_ai("t", r"T\I")).collect()] == [names[3]]
    assert df.where(like_ci_ai("t", "\\")).count() == 1
