"""Readers that stream their files: undecodable bytes by line, and workbooks by their first sheet."""

import random
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from masterkit.plans.feeds import pending_files
from masterkit.sources import encoding, readers
from tests.helpers import collect


@pytest.mark.parametrize("range_bytes", [7, 64, 1 << 20])
def test_bad_bytes_by_file_line_and_position(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    # Deliberately damaged text: bytes that end, cut or break characters, with all kinds of line ends.
    parts = [b"plain text", "é中🙂".encode(), b"\xe9", b"\xff\xfe", "中".encode()[:2], b"\n", b"\n", b"\r\n", b"", b" "]
    want = set()
    for name in ("a.txt", "b c.txt", "empty.txt"):
        data = b"" if name == "empty.txt" else b"".join(rng.choice(parts) for _ in range(150))
        (tmp_path / name).write_bytes(data)
        bad = []
        for number, line in enumerate(data.split(b"\n"), 1):
            at, positions = 0, []
            while at < len(line):
                try:
                    line[at:].decode()
                    break
                except UnicodeDecodeError as error:
                    positions += range(at + error.start, at + error.end)
                    at += error.end
            if positions:
                bad.append((name, number, tuple(f"0x{line[p]:02x}" for p in positions), tuple(p + 1 for p in positions), line.decode("latin-1").removesuffix("\r")))
        want |= {(*row, len(bad)) for row in bad}
    rows = encoding.audit_encoding(spark, str(tmp_path), range_bytes=range_bytes).collect()
    assert {(r[0], r[1], tuple(r[2]), tuple(r[3]), r[4], r[5]) for r in rows} == want and len(rows) == len(want) > 20


def test_workbook_is_read_by_its_first_sheet(spark, tmp_path):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    links = "http://schemas.openxmlformats.org/package/2006/relationships"
    relation = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    rows = "".join(f'<row><c r="B{n}" t="s"><v>1</v></c><c r="A{n}"><v>{n}</v></c></row>' for n in range(2, 30_002))
    with zipfile.ZipFile(tmp_path / "book.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} {relation}><sheets><sheet name="Later part" sheetId="9" r:id="x2"/><sheet name="b" sheetId="1" r:id="x1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{links}"><Relationship Id="x1" Target="worksheets/sheet1.xml"/><Relationship Id="x2" Target="/xl/worksheets/renamed.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>name</t></si><si><r><t>al</t></r><r><t>pha</t></r></si></sst>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/renamed.xml", f'<worksheet {main}><sheetData><row><c t="inlineStr"><is><t>qty</t></is></c><c t="s"><v>0</v></c></row>{rows}</sheetData></worksheet>')
    out = readers.read_workbooks(spark, str(tmp_path), ["name", "qty", "absent"])
    assert out.where("error IS NOT NULL").count() == 0
    assert out.agg(F.count("*"), F.min("name"), F.max("name"), F.sum(F.col("qty").cast("int") - F.col("row_number")), F.count("absent")).first() == (30_000, "alpha", "alpha", 30_000, 0)


def test_pending_files_rank_few_rows_of_a_large_group(spark):
    period, environment = (F.when(F.col("id") >= 0, text).alias(name) for text, name in (("w", "period"), ("prod", "environment")))
    rows = spark.range(5000).select("id", F.concat(F.lit("f"), "id").alias("url"), period, environment, (F.col("id") == 900).alias("imported"), F.timestamp_seconds(F.col("id") % 7).alias("created_at"))
    out = pending_files(rows)
    assert "WindowGroupLimit" in out._jdf.queryExecution().executedPlan().toString()
    newest = sorted((i % 7, i) for i in range(901, 5000))[-6:]
    assert collect(out.where("NOT passed_over"), ["position", "id"]) == [(n, i) for n, (_, i) in enumerate(newest, 1)]
    assert out.count() == 4999 and out.where("position IS NOT NULL").count() == 6
    assert pending_files(rows, None).agg(F.max("position")).first()[0] == 4099


def test_archives_are_applied_whole_or_set_aside(spark, sf001, tmp_path):
    from masterkit.plans import providers
    from masterkit.sources.store import TableStore

    header = ",".join(providers.FEED_TEXT_COLS)
    blank = "," * (len(providers.FEED_TEXT_COLS) - 2)
    files = {"one": f"1000000001,1{blank}\n".encode(), "two": f"1000000002,1{blank}\n".encode() * 20_000 + b"\xff\n"}  # the end is damaged on purpose
    for name, lines in files.items():
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
            archive.writestr(f"npidata_pfile_{name}.csv", f"{header}\n".encode() + lines)
    (tmp_path / "three.zip").write_bytes(b"deliberately no archive")
    ledger = spark.read.parquet(f"{sf001}/feed_ledger.parquet").limit(3).withColumn("environment", F.lit("prod")).withColumn("imported", F.lit(False))
    names = F.element_at(F.array(*map(F.lit, ("one", "two", "three"))), F.row_number().over(Window.orderBy("id")))
    ledger = ledger.withColumn("url", F.concat(F.lit("https://example.org/"), names, F.lit(".zip")))
    store = TableStore(spark, str(tmp_path / "s"))
    providers.standing_registry(store).write(spark.read.parquet(f"{sf001}/provider_registry.parquet").limit(0))
    after, bad = providers.load_archives(store, str(tmp_path), ledger, "2024-01-01 00:00:00")
    assert collect(after.where("imported"), ["url"]) == [("https://example.org/one.zip",)]
    assert sorted(r.source_file.rsplit("/", 1)[1] for r in bad.collect()) == ["three.zip", "two.zip"]
    assert collect(store.read("provider_registry"), ["npi"]) == [(1000000001,)]
