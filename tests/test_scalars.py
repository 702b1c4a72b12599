from pyspark.sql import functions as F

from masterkit.functions import scalars as S
from masterkit.functions.html import unescape_html
from masterkit.operators.clean import GENERIC, PROVIDER, clean_name, clean_name_column


def one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_strict(spark):
    got = one(spark, ["1/5/2018", "01/05/2018", "02/30/2018", "2018-01-05", "1/5/18", "", " 1/5/2018", "N/A", None],
              S.parse_date_strict)
    assert [str(d) if d else None for d in got] == ["2018-01-05", "2018-01-05", None, None, None, None, None, None, None]


def test_normalize_date_passes_other_text(spark):
    got = one(spark, ["1/5/2018", "2018-01-05", "soon", "", None, "02/30/2018"], S.normalize_date)
    assert got == ["2018-01-05", "2018-01-05", "soon", None, None, "02/30/2018"]


def test_parse_int_truncates_exactly(spark):
    got = one(spark, ["12.0", "-12.9", "007", "1E3", "", "AB1", " 1", "1234567890123456789", "99999999999999999999"], S.parse_int)
    assert got == [12, -12, 7, 1000, None, None, 1, 1234567890123456789, None]


def test_parse_int_keep_mode(spark):
    assert one(spark, ["12.0", "AB1", ""], lambda c: S.parse_int(c, "keep")) == ["12", "AB1", None]


def test_parse_bool(spark):
    assert one(spark, ["TRUE", "true", "yes", "1", "", " true", None], S.parse_bool) == [True, True, False, False, False, False, None]


def test_unescape_html(spark):
    # Made-up brand text with entities, as found in device releases.
    got = one(spark, ["&amp; &apos; &#150; &reg", "&amp;amp;", "&bogus;", None], unescape_html)
    assert got == ["& ' – ®", "&amp;", "&bogus;", None]


def test_match_key(spark):
    assert one(spark, ["Co-Q 10 (5%)–x_y", "", None], S.match_key) == ["CoQ105x_y", "", None]


def test_blank_to_null_keeps_other_text(spark):
    vals = ["", "   ", "\t", " a ", "NA", "Null", None]
    assert one(spark, vals, S.blank_to_null) == [None, None, None, " a ", "NA", "Null", None]
    assert one(spark, vals, lambda c: S.blank_to_null(c, whitespace=False)) == [None, "   ", "\t", " a ", "NA", "Null", None]


def test_upper_or_null_and_truncate(spark):
    assert one(spark, ["straße", "", None, " a "], S.upper_or_null) == ["STRASSE", None, None, " A "]
    assert one(spark, ["abcdef", "ab", None], lambda c: S.truncate_to_width(c, 3)) == ["abc", "ab", None]


def test_classify_feed_file(spark):
    urls = ["https://x/a/NPPES_Weekly_1.zip", "https://x/NPPES_Deactivated_2.zip", "https://x/full.zip", "https://weekly/x.zip"]
    assert one(spark, urls, S.classify_feed_file) == ["w", "x", "m", "m"]


def test_part_number(spark):
    assert one(spark, ["a_Part2_of_5.xml", "Part1_Part10.xml", "none.xml"], S.part_number) == [2, 10, None]


def test_clean_headers_both_styles(spark):
    raw = ["DF;Route", "Provider Business Mailing Address Country Code (If outside US)", "  NPI  Deactivation  Date "]
    expected_generic = ["df_route", "provider_business_mailing_address_country_code_if_outside_us", "npi_deactivation_date"]
    expected_provider = ["df;route", "provider_business_mailing_address_country_code", "npi_deactivation_date"]
    assert [clean_name(r, GENERIC) for r in raw] == expected_generic
    assert [clean_name(r, PROVIDER) for r in raw] == expected_provider
    assert one(spark, raw, lambda c: clean_name_column(c, GENERIC)) == expected_generic
    assert one(spark, raw, lambda c: clean_name_column(c, PROVIDER)) == expected_provider


def test_name_key_matching(spark):
    df = spark.createDataFrame([("Aspirin ", "ASPÍRIN", " aspirin")], "a string, b string, c string")
    r = df.select((S.name_key("a") == S.name_key("b")).alias("ab"), (S.name_key("a") == S.name_key("c")).alias("ac")).first()
    assert r["ab"] and not r["ac"]


def test_profile_and_type_inference(spark):
    from masterkit.operators.profile import infer_column_types, profile_columns

    # Made-up raw columns: zero-padded codes, fractions, dates and blanks.
    df = spark.createDataFrame(
        [("02134", "1.50", "1/2/2023", "", "7"), ("10001", "-2.25", "x", None, "12"), ("99999", "3", "2023-01-02", "  ", "3000000000")],
        "zip string, amount string, seen string, empty string, big string")
    prof = {r["column_name"]: r for r in profile_columns(df, exactness=True).collect()}
    assert prof["zip"]["is_whole"] and not prof["zip"]["canonical_integers"]
    assert prof["amount"]["is_numeric"] and not prof["amount"]["is_whole"] and prof["amount"]["max_value"] == 3.0
    assert prof["seen"]["date_like"] and not prof["seen"]["is_numeric"] and prof["seen"]["max_length"] == 10
    assert not prof["empty"]["all_null"] and prof["empty"]["max_length"] == 2
    types = {r["column_name"]: (r["suggested_type"], r["spark_type"]) for r in infer_column_types(profile_columns(df, exactness=True)).collect()}
    assert types["zip"] == ("INT", "string")
    assert types["amount"] == ("DECIMAL(4,3)", "decimal(3,2)")
    assert types["seen"] == ("DATE", "string")
    assert types["big"] == ("BIGINT", "bigint")
