"""Readers and writers on small files built by each test."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.operators.clean import conform_to_schema
from masterkit.sources import readers
from masterkit.sources.sinks import read_clean_csv, write_clean_csv
from tests.helpers import collect


def folder():
    return tempfile.mkdtemp(prefix="masterkit-src-")


def test_code_lines(spark):
    # Made-up service-code lines: a quoted one, one without the closing tab, one with a short code.
    lines = ['0042T\t"Ct scan"\t\r\n', "0043T\tNo closing tab\r\n", "99213\tOffice visit\t\t\r\n", "123\tShort\t\r\n"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert collect(readers.extract_code_lines(df)) == [("0042T", "Ct scan"), ("99213", "Office visit")]


def test_zipped_code_lines_latin1(spark):
    d = folder()
    with zipfile.ZipFile(os.path.join(d, "codes.zip"), "w") as z:
        z.writestr("codes.txt", "0042T\tRéunion\t\r\n".encode("latin-1"))
    rows = readers.extract_code_lines(readers.read_zip_lines(spark, d)).collect()
    assert [(r["cpt_code"], r["service"]) for r in rows] == [("0042T", "Réunion")]


def test_html_table(spark):
    html = ("<html><table><tr><th>Term</th><th>Code</th></tr><tr><td>Tablet &amp; film</td><td>C42</td></tr>"
            "<tr><td>bad</td></tr></table><table><tr><td>x</td><td>y</td></tr></table></html>")
    pairs, rejects = readers.extract_html_table(spark.createDataFrame([(1, html)], "page_id long, html string"))
    assert [(r["spl_acceptable_term"], r["code"]) for r in pairs.collect()] == [("Tablet & film", "C42")]
    assert [(r["row_position"], r["cells"]) for r in rejects.collect()] == [(2, 1)]


def test_links(spark):
    html = ('<a href="files/a_weekly.zip">a</a> <a href="/root/b.ZIP">b</a> <a href="https://o.example/c.zip">c</a>'
            '<a href="d.csv" download="NPPES_d">d</a><a href="x.html">x</a>')
    pages = spark.createDataFrame([("https://h.example/dir/page.html", html)], "url string, html string")
    links = [r["link"] for r in readers.extract_links(pages, suffix=".zip").orderBy("link_position").collect()]
    assert links == ["https://h.example/dir/files/a_weekly.zip", "https://h.example/root/b.ZIP", "https://o.example/c.zip"]
    assert [r["link"] for r in readers.extract_links(pages, download_prefix="NPPES").collect()] == ["https://h.example/dir/d.csv"]
    assert [r["href"] for r in readers.extract_links(pages, contains="weekly", first_only=True).collect()] == ["files/a_weekly.zip"]
    assert readers.extract_links(pages, suffix=".zip", max_links=2).count() == 0


def test_zip_members_and_errors(spark):
    d = folder()
    with zipfile.ZipFile(os.path.join(d, "good.zip"), "w") as z:
        z.writestr("npidata_pfile_1.csv", 'npi,name\n1,"A, B"\n2,"say ""hi"""\n')
        z.writestr("npidata_pfile_1_FileHeader.csv", "npi,name\n")
    with zipfile.ZipFile(os.path.join(d, "two.zip"), "w") as z:
        z.writestr("npidata_pfile_a.csv", "npi\n1\n")
        z.writestr("npidata_pfile_b.csv", "npi\n2\n")
    with zipfile.ZipFile(os.path.join(d, "none.zip"), "w") as z:
        z.writestr("other.csv", "npi\n1\n")
    with open(os.path.join(d, "broken.zip"), "wb") as f:
        f.write(b"not a zip")
    rows = readers.read_zip_members(spark, d, ["npi", "name"])
    good, bad = readers.good_and_bad_files(rows)
    assert collect(good, ["row_number", "npi", "name"]) == [(1, "1", "A, B"), (2, "2", 'say "hi"')]
    assert sorted(os.path.basename(r["source_file"]) for r in bad.collect()) == ["broken.zip", "none.zip", "two.zip"]


def test_workbook(spark):
    d = folder()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = (f'<worksheet xmlns="{ns}"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
             f'<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>42</v></c></row>'
             f'<row r="3"><c r="B3"><v>7</v></c></row></sheetData></worksheet>')
    strings = f'<sst xmlns="{ns}"><si><t>name</t></si><si><t>qty</t></si><si><t>Aspirin</t></si></sst>'
    with zipfile.ZipFile(os.path.join(d, "book.xlsx"), "w") as z:
        z.writestr("xl/sharedStrings.xml", strings)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", sheet.replace("42", "99"))
    rows = readers.read_workbooks(spark, d, ["name", "qty"])
    assert collect(rows, ["row_number", "name", "qty"]) == [(1, "Aspirin", "42"), (2, None, "7")]


def test_device_xml(spark):
    d = folder()
    xml = ('<?xml version="1.0"?><gudid xmlns="http://www.fda.gov/cdrh/gudid"><header><n>1</n></header>'
           "<device><publicDeviceRecordKey>k1</publicDeviceRecordKey><brandName>B&amp;amp;C</brandName><dunsNumber>007</dunsNumber>"
           "<identifiers><identifier><deviceId>007</deviceId><deviceIdType>Primary</deviceIdType></identifier></identifiers>"
           "<contacts></contacts></device></gudid>")
    with open(os.path.join(d, "rel_Part1_of_2.xml"), "w") as f:
        f.write(xml)
    rows = readers.read_device_xml(spark, d).collect()
    assert len(rows) == 1 and rows[0]["record_key"] == "k1" and rows[0]["brand_name"] == "B&amp;C"
    assert rows[0]["duns_number"] == "007" and rows[0]["identifiers"][0]["device_id"] == "007"
    assert rows[0]["contacts"] == [] and rows[0]["source_file"] == "rel_Part1_of_2.xml"


def test_delimited_and_clean_csv_round_trip(spark):
    d = folder()
    # Made-up listing text with a doubled quote, a quoted newline and a Latin-1 accent.
    with open(os.path.join(d, "in.csv"), "wb") as f:
        f.write('a;b\n"x ""q""";"line1\nline2"\nRéal; NA\n'.encode("latin-1"))
    df = readers.read_delimited(spark, d, sep=";", encoding="ISO-8859-1", multiline=True).drop("_source_file", "_block")
    assert collect(df) == [("Réal", " NA"), ('x "q"', "line1\nline2")]
    tokens = readers.read_delimited(spark, d, sep=";", encoding="ISO-8859-1", null_tokens=[" NA"], multiline=True)
    assert tokens.where(F.col("b").isNull()).count() == 1
    out = os.path.join(folder(), "out")
    write_clean_csv(df, out)
    assert collect(read_clean_csv(spark, out)) == collect(df)
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in os.listdir(out) if p.endswith(".csv"))
    assert '"a","b"' in text and '"x ""q"""' in text


def test_conform_payments_subset(spark):
    # Made-up payment rows: a good one and one with an unreadable amount and date.
    df = spark.createDataFrame([("1", "12.50", "2020-01-02"), ("2", "abc", "soon")],
                               "record_id string, total_amount_of_payment_usdollars string, date_of_payment string")
    schema = T.StructType([T.StructField("record_id", T.IntegerType()), T.StructField("physician_profile_id", T.IntegerType()),
                           T.StructField("total_amount_of_payment_usdollars", T.DecimalType(10, 2)),
                           T.StructField("date_of_payment", T.DateType()), T.StructField("program_year", T.IntegerType())])
    conformed, rejects = conform_to_schema(df, schema)
    assert conformed.schema == schema and conformed.where("record_id = 1").first()["total_amount_of_payment_usdollars"] is not None
    assert sorted(r["failed_column"] for r in rejects.collect()) == ["date_of_payment", "total_amount_of_payment_usdollars"]
