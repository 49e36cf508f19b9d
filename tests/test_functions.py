"""Scalar rules on small invented values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vigie.functions import amounts, dates, sentiment, text, venues
from vigie.functions.json_values import allow_repeated_keys, json_object, last_of_repeated_keys


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sentiment_scales(spark):
    assert one(spark, sentiment.sentiment_score, [0, 4, 2, None], "int") == [-1, 1, 0, 0]
    assert one(spark, sentiment.sentiment_label01, [0, 4, 2, None], "int") == [0.0, 1.0, 0.0, 0.0]
    assert one(spark, sentiment.display_label, [1.0, 0.0, None, 0.5], "double") == ["Positif", "Négatif", "Inconnu", "Inconnu"]


def test_clean_post_text(spark):
    got = one(spark, text.clean_post_text, ["@Bob I don't LOVE #Café 2day http://x.co/a", None, "a\t\tb\nc  ", "  "])
    assert got == ["i dont love caf day", "", "a b c", ""]


def test_entities_ascii_and_unicode(spark):
    assert one(spark, lambda c: text.extract_entities(c, "#", "ascii"), ["#Go #go #café"]) == [["go", "go", "caf"]]
    assert one(spark, lambda c: text.extract_entities(c, "#", "unicode"), ["#Go #go #café"]) == [["go", "go", "café"]]
    assert one(spark, lambda c: text.extract_entities(c, "@", "ascii"), ["a@b.fr", None]) == [["b"], []]


def test_name_matching_folds_accents_and_ignores_order(spark):
    def match(c):
        return text.name_matches(c, "zoe martin")

    assert one(spark, match, ["MARTIN Zoé", "Zoe-Martinez", "martin", None, "ZOË  MARTIN"]) == [True, True, False, False, True]


def test_referee_key(spark):
    assert one(spark, text.referee_key, ["MAËLIS VORANDEL", "Vorandel Maëlis", "vorandel  maelis", "", None]) == [
        "maelis vorandel", "maelis vorandel", "maelis vorandel", None, None]


def test_french_dates(spark):
    got = one(spark, dates.french_date, ["31/07/2024", "01/08/2024", "2024-08-01", "31/02/2024", "1/1/99", "0/1/2024", None])
    assert got == [dt.date(2024, 7, 31), dt.date(2024, 8, 1), None, dt.date(2024, 3, 2), dt.date(1999, 1, 1), None, None]
    seasons = spark.createDataFrame([(d,) for d in got[:3]], "d date").select(dates.season(F.col("d"))).collect()
    assert [r[0] for r in seasons] == ["2023-2024", "2024-2025", "Inconnue"]


def test_time_minutes(spark):
    assert one(spark, dates.time_minutes, ["9:05", "24:00", "9h05", "20:30", " 7:00 ", None]) == [545, None, None, 1230, 420, None]


def test_fact_amounts(spark):
    got = one(spark, amounts.fact_amount, ["1 044,40 €", "0", "1.044,40", "12 km", "NaN", "35.5", None])
    assert got == [Decimal("1044.4000"), Decimal("0.0000"), None, None, None, Decimal("35.5000"), None]


def test_record_amounts(spark):
    got = one(spark, amounts.record_amount, ["12,5 km", "1 035,40", "21 KM", "35,50 €", "nan", "", None])
    assert got == [12.5, 1035.4, 21.0, 35.5, None, None, None]


def test_sheet_amounts(spark):
    assert one(spark, amounts.sheet_amount, ["35,50", "12.0", "35,50 €", "NaN", "12 km", "0", ""]) == [
        "35.5", "12", "", "", "", "0", ""]


def test_club_group(spark):
    assert one(spark, venues.club_group, ["NORD / SUD BC - 2", "  ", "AB - 12", "A-1"]) == [
        "NORD/SUD BC", "Club non renseigne", "AB", "A-1"]


def test_address_key_and_city(spark):
    key = one(spark, venues.address_key, ["GYMNASSE A Rute B 75001 PARIS (Tél: 0)", "Salle (Bis) 12 rue X;,", None])
    assert key == ["GYMNASE A Route B 75001 PARIS", "Salle (Bis) 12 rue X", ""]
    city = one(spark, lambda c: venues.city_from_key(venues.address_key(c)), ["GYMNASSE A Rute B 75001 PARIS (Tél: 0)", "x 123456 Y"])
    assert city == ["PARIS", ""]


@pytest.mark.parametrize("code,dept", [("20100", "2A"), ("20200", "2B"), ("97400", "97"), (None, None)])
def test_department_candidates(spark, code, dept):
    assert one(spark, venues.department_from_postcode, [code]) == [dept]


def test_names_fold_alike_in_columns_and_parameters(spark):
    letters = [chr(c) for c in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)) if chr(c).islower()]
    rows = spark.createDataFrame([(f"a{c}b",) for c in [*letters, "NGUYỄN Thị"]], "name string")
    for name, folded in rows.select("name", text.normalize_name(F.col("name"))).collect():
        assert folded == text.normalize_name_text(name), name


def test_json_is_read_strictly_and_repeated_keys_count_once_at_every_depth(spark):
    # Made-up model answers, some of them no JSON.
    allow_repeated_keys(spark)
    cases = {
        '{"a":NaN}': None, '{"a":-Infinity}': None, "{'a':1}": None, '{"a":1} x': None, '{"z":1,"a":"b"}': '{"z":1,"a":"b"}',
        '{"a":{"b":1,"b":2}}': '{"a":{"b":2}}', '{"z":[{"q":"1:2","q":"x"}],"a":1,"a":"\\":1"}': '{"a":"\\":1","z":[{"q":"x"}]}',
        '{"a":"\\"b\\":1, \\"b\\":2","c":{}}': '{"a":"\\"b\\":1, \\"b\\":2","c":{}}',
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    found = rows.select("text", last_of_repeated_keys(json_object(F.col("text"))).alias("object")).collect()
    assert {r.text: r.object for r in found} == cases
