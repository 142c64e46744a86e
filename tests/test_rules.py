"""Edge cases of the column rules, on small rows built here (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldscan.functions import crops as C
from fieldscan.functions import intake as I
from fieldscan.functions import scores as S
from fieldscan.functions import text as X
from fieldscan.functions.weather import grid_cell, parse_reply
from fieldscan.operators import advice as A


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(F.expr(expr)).collect()]


def test_coordinate_parsing(spark):
    values = ["21.5", " 21.5 ", "21.5\t", "+77.2", "-3.25", ".5", "2.1e1", "1E-2", "999.0", "nan", "NaN", "inf",
              "Infinity", "1e999", "21,4482", "21.5d", "abc", "N/A", "", "  ", None, "1.2.3", "0x10", " 21.5"]
    got = one_column(spark, values, I.parse_coordinate("v"))
    want = [21.5, 21.5, 21.5, 77.2, -3.25, 0.5, 21.0, 0.01, 999.0, None, None, None, None, None, None, None, None,
            None, None, None, None, None, None, 21.5]
    assert got == want


def test_coordinate_errors(spark):
    rows = [("1.0", "2.0"), (None, "2.0"), ("1.0", " "), ("abc", "2.0"), ("nan", None), ("21,5", "x")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        "*", F.expr(I.parse_coordinate("a")).alias("la"), F.expr(I.parse_coordinate("b")).alias("lo")
    )
    got = [r[0] for r in df.select(F.expr(I.coordinate_error("a", "b", "la", "lo"))).collect()]
    assert got == [None, "missing coordinates", "missing coordinates", "invalid coordinates", "missing coordinates",
                   "invalid coordinates"]


def test_crop_detection_rules(spark):
    rows = [
        ("Soybean", "cotton nearby", None, "soybean"),
        ("OTHER", "Rice plot beside the wheat", None, "wheat"),
        ("Unknown", "Seed price rose 5%", None, "rice"),
        ("Unknown", "", "1/crop_20260101000000.jpg", "soybean"),
        ("Unknown", "", "1/crop_20260101000000.wheat", "wheat"),
        (" Soybean", "", None, " soybean"),
        ("unknown", "ＷＨＥＡＴ field", None, "soybean"),
        ("Unknown", "Tomatoes and cotton", None, "cotton"),
        ("", "", None, ""),
    ]
    df = spark.createDataFrame(rows, "e string, d string, p string, want string")
    got = df.select(F.expr(C.detect_crop("e", "d", "p")).alias("got"), "want").collect()
    assert [r.got for r in got[:-1]] == [r.want for r in got[:-1]]
    # An empty explicit crop is not a crop name: the defaults turn it into Unknown first.
    assert got[-1].got == "soybean"


def test_soil(spark):
    assert one_column(spark, ["soil.png", " ", "", None], C.infer_soil("v")) == ["black soil", "black soil", "alluvial", "alluvial"]


def test_language_codes(spark):
    values = ["MARATHI", "Telugu (India)", " Tamil", "हिन्दी", "French", "hi", " ", "Marathi (IN)", "gujarati\tIN",
              "Spanish Latin America", "English"]
    got = one_column(spark, values, X.language_code("v"))
    assert got == ["mr", "te", "ta", "en", "en", "en", "en", "mr", "gu", "es", "en"]


def test_image_paths(spark):
    t = dt.datetime(2026, 7, 2, 3, 4, 5)
    rows = [(7, "leaf.v2.PNG", t), (7, ".jpg", t), (7, "wheat", t), (7, "leaf.", t), (7, "", t), (7, None, t)]
    df = spark.createDataFrame(rows, "id bigint, n string, t timestamp")
    got = [r[0] for r in df.select(F.expr(X.image_path("id", "crop", "n", "t"))).collect()]
    assert got == ["7/crop_20260702030405.PNG", "7/crop_20260702030405.jpg", "7/crop_20260702030405.wheat",
                   "7/crop_20260702030405.", None, None]


def test_risk_bands(spark):
    got = one_column(spark, [0.3999, 0.4, 0.6999, 0.7, 1.0, None, float("nan")], S.risk_level("v"), "v double")
    assert got == ["Low", "Medium", "Medium", "High", "High", "Unknown", "Unknown"]


def test_alignment_and_top_class(spark):
    rows = [([1, 3], [0.25, 0.75]), ([0, 1, 2], [0.1, 0.45, 0.45]), ([0, 1], [0.5, float("nan")]), ([0, 1], [1.0]), ([0], None)]
    df = spark.createDataFrame(rows, "c array<int>, p array<double>").select(F.expr(S.align_probabilities("c", "p")).alias("a"))
    out = df.select("a", F.expr(S.top_probability("a")).alias("top"), F.expr(S.top_index("a")).alias("i")).collect()
    assert out[0].a[1] == 0.25 and out[0].a[3] == 0.75 and sum(out[0].a) == 1.0 and len(out[0].a) == 19
    assert (out[0].top, out[0].i) == (0.75, 3)
    assert (out[1].top, out[1].i) == (0.45, 1)
    assert out[2].top is None and out[2].i is None
    assert out[3].a is None and out[4].a is None


def test_template_fill_is_single_pass(spark):
    # Made-up farmer text that itself contains slot markers and format codes.
    rows = [("Crop {crop}: '{description}' / {crop}", "rice {description}", "100%s {crop} %d")]
    df = spark.createDataFrame(rows, "t string, crop string, d string")
    got = df.select(F.expr(A.fallback_advice("t", "crop", "d"))).first()[0]
    assert got == "Crop rice {description}: '100%s {crop} %d' / rice {description}"


def test_risk_advice_formats_weather(spark):
    rows = [("{disease} at {temperature}°C, {humidity}% {crop}", "rust", 0.0, 40.5), ("{temperature}/{humidity}", "x", None, None),
            ("{temperature}", "x", -3.25, 1.0), ("{temperature}", "x", 12.35, 1.0)]
    df = spark.createDataFrame(rows, "t string, d string, temp double, hum double")
    got = [r[0] for r in df.select(F.expr(A.risk_advice("t", "d", "temp", "hum"))).collect()]
    assert got == ["rust at 0.0°C, 41% {crop}", "N/A/N/A", "-3.2", "12.4"]


def test_weather_reply_parsing(spark):
    rows = ["not json", "{}", '{"current":null}', '{"current":5}', '{"current":{"temperature_2m":12,"relative_humidity_2m":"40"}}',
            '{"current":{"temperature_2m":null,"relative_humidity_2m":40.5}}', '{"current":{"temperature_2m":21.5,',
            '{"current":{"temperature_2m":true,"relative_humidity_2m":7}}', "[1, 2]"]
    df = spark.createDataFrame([(r,) for r in rows], "p string").select(F.expr(parse_reply("p")).alias("c"))
    got = [(r.c.temperature_2m, r.c.relative_humidity_2m) if r.c else (None, None) for r in df.collect()]
    assert got == [(None, None), (None, None), (None, None), (None, None), (12.0, None), (None, 40.5), (None, None),
                   (None, 7.0), (None, None)]


def test_weather_reply_must_be_strict_json(spark):
    # Deliberately broken replies, made up for the test.
    reply = '{"current":{"temperature_2m":%s,"relative_humidity_2m":40}}'
    rows = [reply % "NaN", reply % '"NaN"', reply.replace('"', "'") % "1", reply % "1" + " x", reply % "1" + "," + reply % "2"]
    assert one_column(spark, rows, f"{parse_reply('v')}.temperature_2m") == [None] * 5


def test_crop_list_with_text_after_the_object_falls_back(spark):
    from fieldscan.sources.config import supported_crops

    for body, crops in (('{"supported_crops":["Rice"]}', {"rice"}), ('{"supported_crops":["Rice"]} x', {"soybean", "soya bean", "soybeans"}),
                        ('{"supported_crops":["Rice"]},{}', {"soybean", "soya bean", "soybeans"})):
        config = spark.createDataFrame([(1, body)], "version long, body string").selectExpr("*", "timestamp'2026-06-01' AS published_at")
        assert {r[0] for r in supported_crops(config).collect()} == crops


def test_grid_cells_use_floor(spark):
    got = one_column(spark, [-0.1, 0.1, 0.25, -0.25, 28.6139], grid_cell("v"), "v double")
    assert got == [-1, 0, 1, -1, 114]
