import pytest
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.functions import text as X

CITY_CASES = [
    (" São Paulo\r", "sao paulo"),
    ("SBC/SP", "sao bernardo do campo"),
    ("Paraná", "unknown"),
    ("olho dagua", "olho d'agua"),
    ("olho dagua grande", "olho dagua grande"),
    ("sao miguel do oeste", "sao miguel d'oeste"),
    ("sao miguel d'oeste", "sao miguel do oeste"),
    ("sao  paluo", "sao paluo"),
    ("centro", "unknown"),
    ("* cidade", "unknown"),
    ("tab\tcity", "tab\tcity"),
    (None, None),
]

GEO_CASES = [
    ("sa£o paulo", "sao paulo"),
    ("maceiã³", "maceio"),
    ("santa bárbara d´oeste", "santa barbara d'oeste"),
    ("bacaxa (saquarema) - distrito", "bacaxa"),
    ("lages - sc", "lages sc"),
]


def _eval(spark, values, sql):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.selectExpr(f"{sql} AS y").collect()]


def test_canonical_city(spark):
    got = _eval(spark, [c for c, _ in CITY_CASES], X.canonical_city_sql("x"))
    assert got == [e for _, e in CITY_CASES]


def test_geolocation_city(spark):
    df = spark.createDataFrame([(c,) for c, _ in GEO_CASES], "x string")
    out = df.selectExpr(f"{X.normalize_geo_city('x')} AS n").selectExpr(f"{X.correct_city('n')} AS y")
    assert [r[0] for r in out.collect()] == [e for _, e in GEO_CASES]


def test_alias_table_has_the_documented_size():
    aliases = [a for names, _ in X.CITY_ALIASES for a in names]
    assert len(aliases) == 59 and len(X.JUNK_CITIES) == 9


@pytest.mark.parametrize(
    "raw,expected",
    [("40.0", 40), ("12.7", 12), ("12.996", 13), ("3000000000", None), ("abc", None), (" 705 ", 705),
     ("12,50", None), ("", None), (None, None), ("-12.996", -13)],
)
def test_whole_numbers(spark, raw, expected):
    assert _eval(spark, [raw], C.read_whole_number_sql("x")) == [expected]


@pytest.mark.parametrize(
    "raw,expected",
    [("True", True), ("false", False), ("2", True), ("0", False), ("yes", None), ("", None), (None, None),
     (" 1 ", True), ("-0", False)],
)
def test_flags(spark, raw, expected):
    assert _eval(spark, [raw], C.read_flag_sql("x")) == [expected]


def test_times_money_integers(spark):
    t = _eval(spark, ["2017-01-02 03:04:05", " 2017-01-02 ", "02/01/2017 03:04", "", "2017-02-30"],
              C.read_time_sql("x"))
    assert [str(v) if v else None for v in t] == ["2017-01-02 03:04:05", "2017-01-02 00:00:00", None, None, None]
    m = _eval(spark, ["12.50", " 3.1", "12,50", "1e3", None], C.read_money_sql("x"))
    assert [str(v) if v is not None else None for v in m] == ["12.50", "3.10", None, None, None]
    i = _eval(spark, ["1", "1.0", " -3 ", "x", "99999999999"], C.read_int_sql("x"))
    assert i == [1, None, -3, None, None]


def test_growth_label(spark):
    df = spark.createDataFrame(
        [(100.0, 0.0), (250.0, 100.0), (200.0, 250.0), (1234567.891, 1.0), (1.0, 3.0)], "cur double, prev double"
    )
    got = [r[0] for r in df.select(C.growth_label("cur", "prev")).collect()]
    assert got == ["0%", "150%", "-20%", "123457000%", "-66.67%"]


def test_readers_reject_a_final_line_break(spark):
    df = spark.createDataFrame([("40\n", "true\n", "2018-01-01\n"), (" 40 ", "0", "2018-01-01")], "n string, f string, t string")
    bad, good = df.select(C.read_int("n"), C.read_money("n"), C.read_whole_number("n"), C.read_flag("f"), C.read_time("t")).collect()
    assert list(bad) == [None] * 5
    assert list(good)[:4] == [40, 40, 40, False] and good[4] is not None


def test_growth_keeps_six_digits_at_any_size(spark):
    df = spark.createDataFrame([(1234567.0, 1.0), (1e30, 1.0), (12346.678, 1.0)], "cur double, prev double")
    got = [r[0] for r in df.select(C.growth_label("cur", "prev")).collect()]
    assert got[0] == "123457000%" and got[2] == "1234570%"
    assert got[1].startswith("1") and len(got[1]) == 34
