"""Readers for the release formats: delimited text, zipped members, device XML, spreadsheets, coded text lines,
HTML tables and download links.

Splittable text goes through Spark's own readers. Archives and workbooks do not split, so their paths are spread
over tasks and each task streams its files with the standard library (``zipfile``, ``csv``, ``xml.etree``),
emitting Arrow batches. A file that cannot be read becomes an error row instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from functools import reduce
from typing import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masterkit.functions.html import unescape_html
from masterkit.operators.clean import PROVIDER, clean_name
from masterkit.session import ship_with_tasks

ship_with_tasks(__name__)

# Tokens pandas reads as missing by default; used when a caller asks for pandas-style missing values.
PANDAS_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
BATCH_ROWS = 10_000


def _open_path(path: str):
    """Open a file path from a task: local paths directly, other schemes through pyarrow's filesystems."""
    if path.startswith("file:"):
        return open(re.sub(r"^file:(//)?", "", path), "rb")
    if "://" not in path:
        return open(path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """File paths under ``path`` (the file contents are not read)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path).select(
        "path", "length"
    )


def files_by_header(spark: SparkSession, paths, sep: str, encoding: str) -> list[list[str]]:
    """The files under ``paths`` in groups with the same header record. Tasks read the headers; only paths and headers
    reach the driver, which has to list the files anyway."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select("path")

    def first_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads = []
            for path in batch["path"]:
                with _open_path(path) as handle:
                    heads.append("\t".join(next(csv.reader(io.TextIOWrapper(handle, encoding=encoding, newline=""), delimiter=sep), [])))
            yield pd.DataFrame({"path": batch["path"], "head": heads})

    groups = files.mapInPandas(first_records, "path string, head string").where("head != ''").groupBy("head").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return sorted(r["paths"] for r in groups.collect())


def read_delimited(spark: SparkSession, paths, sep: str = ",", encoding: str = "UTF-8", null_tokens=(),
                   multiline: bool = False) -> DataFrame:
    """Headered delimited text as all-string columns, with the source file and the file block of each row.

    Files bind by column name: their columns may differ in order, and one that a file lacks is NULL there. Doubled quotes
    are honoured; nothing is inferred. Large files are read in parallel; pass ``multiline`` if quoted fields hold newlines,
    which takes one task for each file. ``null_tokens`` lists text read as NULL (pass ``PANDAS_NULL_TOKENS`` for pandas'
    defaults); otherwise only empty fields are NULL.
    """
    reader = (
        spark.read.option("header", True).option("sep", sep).option("encoding", encoding).option("quote", '"')
        .option("escape", '"').option("multiLine", multiline).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    groups = files_by_header(spark, paths, sep, encoding)
    frames = [_with_source(reader.csv(group), null_tokens) for group in groups] or [_with_source(reader.csv(paths), null_tokens)]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.select(*[c for c in out.columns if c not in ("_source_file", "_block")], "_source_file", "_block")


def _with_source(df: DataFrame, null_tokens) -> DataFrame:
    data_cols = list(df.columns)
    out = df.select(*[F.col(f"`{c}`") for c in data_cols], F.col("_metadata.file_path").alias("_source_file"),
                    F.col("_metadata.file_block_start").alias("_block"))
    if null_tokens:
        tokens = F.array(*[F.lit(t) for t in null_tokens])
        out = out.select(*[F.when(~F.array_contains(tokens, F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) for c in data_cols],
                         "_source_file", "_block")
    return out


def _zip_rows(batches: Iterator[pd.DataFrame], member_pattern: str, exclude: str | None, columns: list[str]) -> Iterator[pd.DataFrame]:
    wanted = re.compile(member_pattern)
    skip = re.compile(exclude) if exclude else None
    out_cols = ["source_file", "member", "row_number", "error", *columns]

    def emit(buf):
        return pd.DataFrame(buf, columns=out_cols)

    for batch in batches:
        for path in batch["path"]:
            try:
                with _open_path(path) as handle, zipfile.ZipFile(handle) as archive:
                    names = [n for n in archive.namelist() if wanted.search(n.rsplit("/", 1)[-1]) and not (skip and skip.search(n))]
                    if len(names) != 1:
                        yield emit([[path, None, None, f"expected one matching member, found {len(names)}", *([None] * len(columns))]])
                        continue
                    with archive.open(names[0]) as raw:
                        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", errors="strict", newline=""))
                        header = next(reader, [])
                        index = {clean_name(h, PROVIDER): i for i, h in enumerate(header)} | {h: i for i, h in enumerate(header)}
                        picks = [index.get(c) for c in columns]
                        if None in picks:
                            lacking = ", ".join(c for c, i in zip(columns, picks, strict=True) if i is None)
                            yield emit([[path, names[0], None, f"columns not in the header: {lacking}", *([None] * len(columns))]])
                            continue
                        buf = []
                        for n, rec in enumerate(reader, start=1):
                            buf.append([path, names[0], n, None, *[rec[i] if i is not None and i < len(rec) else None for i in picks]])
                            if len(buf) >= BATCH_ROWS:
                                yield emit(buf)
                                buf = []
                        if buf:
                            yield emit(buf)
            except Exception as exc:
                yield emit([[path, None, None, f"{type(exc).__name__}: {exc}", *([None] * len(columns))]])


def read_zip_members(spark: SparkSession, path: str, columns: list[str], member_pattern: str = r"^npidata_pfile_.*\.csv$",
                     exclude: str | None = "FileHeader", glob: str = "*.zip", partitions: int | None = None) -> DataFrame:
    """Rows of the one matching CSV member of each archive under ``path``, by header name as published or cleaned, as text.

    Output: ``source_file, member, row_number, error`` and ``columns``. An archive with zero or several matching
    members, one that lacks a wanted column, or one that fails to open or decode, gives a single row with ``error`` set and no data.
    """
    files = list_files(spark, path, glob).select("path")
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("member", T.StringType()),
         T.StructField("row_number", T.LongType()), T.StructField("error", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    return files.repartition(n, "path").mapInPandas(lambda it: _zip_rows(it, member_pattern, exclude, columns), schema)


def good_and_bad_files(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reader output into data rows of readable files and one row per quarantined file with its error."""
    bad = rows.where(F.col("error").isNotNull()).select("source_file", "error")
    good = rows.join(bad.select("source_file"), "source_file", "left_anti").drop("error")
    return good, bad


def _zip_lines(batches: Iterator[pd.DataFrame], member_pattern: str, encoding: str) -> Iterator[pd.DataFrame]:
    wanted = re.compile(member_pattern)
    for batch in batches:
        for path in batch["path"]:
            buf = []
            try:
                with _open_path(path) as handle, zipfile.ZipFile(handle) as archive:
                    for name in archive.namelist():
                        if not wanted.search(name):
                            continue
                        with archive.open(name) as raw:
                            for n, line in enumerate(io.TextIOWrapper(raw, encoding=encoding, newline=""), start=1):
                                buf.append((path, name, n, line, None))
                                if len(buf) >= BATCH_ROWS:
                                    yield pd.DataFrame(buf, columns=["source_file", "member", "line_number", "line", "error"])
                                    buf = []
            except Exception as exc:
                buf.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
            if buf:
                yield pd.DataFrame(buf, columns=["source_file", "member", "line_number", "line", "error"])


def read_zip_lines(spark: SparkSession, path: str, member_pattern: str = r"\.txt$", encoding: str = "ISO-8859-1",
                   glob: str = "*.zip") -> DataFrame:
    """Every line (line ending kept) of the matching text members of each archive, decoded with ``encoding``."""
    files = list_files(spark, path, glob).select("path")
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "source_file string, member string, line_number long, line string, error string"
    return files.repartition(n, "path").mapInPandas(lambda it: _zip_lines(it, member_pattern, encoding), schema)


def extract_code_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(cpt_code, service)`` from lines of a five-character code and a description, parted and closed by tabs; one pair of
    matching surrounding quotes is removed from the service. ``unreadable_files`` has the archives that gave no lines."""
    line = F.col(line_col)
    fields = F.filter(F.split(F.regexp_replace(line, r"\r\n$", ""), "\t"), lambda field: field != "")
    code, service = F.get(fields, F.lit(0)), F.get(fields, F.lit(1))
    coded = line.endswith("\t\r\n") & (F.size(fields) == 2) & line.startswith(code) & code.rlike(r"(?U)^\w{5}$")
    return lines.where(coded).select(code.alias("cpt_code"), F.regexp_replace(service, r"^([\"'])(.*)\1$", "$2").alias("service"))


def unreadable_files(rows: DataFrame) -> DataFrame:
    """``source_file`` and ``error`` of the files that a reader could not read."""
    return rows.where(F.col("error").isNotNull()).select("source_file", "error").distinct()


def device_xml_schema() -> T.StructType:
    """The parsed shape of one ``device`` element; an explicit schema keeps ``007`` as text and one-item lists as lists."""
    s = T.StringType()
    ident = T.StructType([T.StructField(n, s) for n in ("deviceId", "deviceIdType", "deviceIdIssuingAgency", "containsDINumber",
                                                         "pkgQuantity", "pkgDiscontinueDate", "pkgStatus", "pkgType")])
    contact = T.StructType([T.StructField(n, s) for n in ("phone", "phoneExtension", "email")])
    return T.StructType([
        T.StructField("publicDeviceRecordKey", s),
        T.StructField("deviceDescription", s), T.StructField("companyName", s), T.StructField("brandName", s),
        T.StructField("dunsNumber", s), T.StructField("rx", s), T.StructField("otc", s),
        T.StructField("identifiers", T.StructType([T.StructField("identifier", T.ArrayType(ident))])),
        T.StructField("contacts", T.StructType([T.StructField("customerContact", T.ArrayType(contact))])),
    ])


def read_device_xml(spark: SparkSession, path: str) -> DataFrame:
    """One record per ``device`` child of each release file's root (the ``header`` element is skipped), in the
    parsed-release layout: record key, source file, text fields, identifier and contact lists."""
    raw = (spark.read.format("xml").option("rowTag", "device").option("ignoreSurroundingSpaces", True)
           .schema(device_xml_schema()).load(path))
    def ident(x):
        return F.struct(
            x["deviceId"].alias("device_id"), x["deviceIdType"].alias("device_id_type"),
            x["deviceIdIssuingAgency"].alias("device_id_issuing_agency"), x["containsDINumber"].alias("contains_di_number"),
            x["pkgQuantity"].try_cast("int").alias("pkg_quantity"), x["pkgDiscontinueDate"].alias("pkg_discontinue_date"),
            x["pkgStatus"].alias("pkg_status"), x["pkgType"].alias("pkg_type"))

    def contact(c):
        return F.struct(c["phone"].alias("phone"), c["phoneExtension"].alias("phone_extension"), c["email"].alias("email"))

    return raw.select(
        F.col("publicDeviceRecordKey").alias("record_key"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("deviceDescription").alias("device_description"), F.col("companyName").alias("company_name"),
        F.col("brandName").alias("brand_name"), F.col("dunsNumber").alias("duns_number"), "rx", "otc",
        F.coalesce(F.transform("identifiers.identifier", ident), F.array()).alias("identifiers"),
        F.coalesce(F.transform("contacts.customerContact", contact), F.array()).alias("contacts"),
    )


SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of one part of a workbook, each dropped once it is used."""
    with book.open(part) as xml:
        open_elements = []
        for event, element in ElementTree.iterparse(xml, ("start", "end")):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if element.tag == tag:
                yield element
                open_elements[-1].clear()


def _first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the workbook's first sheet, by the workbook's own list of sheets and links (without links: the first part)."""
    if "xl/_rels/workbook.xml.rels" not in book.namelist():
        return min(n for n in book.namelist() if n.startswith("xl/worksheets/sheet"))
    first = next(_elements(book, "xl/workbook.xml", f"{SHEET}sheet")).get(RELATION)
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(link.get("Target") for link in links if link.get("Id") == first)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _shown_text(element: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{SHEET}t"))


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return _shown_text(cell)
    value = cell.findtext(f"{SHEET}v")
    return shared[int(value)] if cell.get("t") == "s" and value is not None else value


def _sheet_rows(book: zipfile.ZipFile) -> Iterator[dict[int, str | None]]:
    """The rows of the first sheet as text by column, one at a time."""
    shared = [_shown_text(item) for item in _elements(book, "xl/sharedStrings.xml", f"{SHEET}si")] if "xl/sharedStrings.xml" in book.namelist() else []
    for row in _elements(book, _first_sheet(book), f"{SHEET}row"):
        values, position = {}, -1
        for cell in row.iterfind(f"{SHEET}c"):
            position = _col_index(cell.get("r")) if cell.get("r") else position + 1
            values[position] = _cell_text(cell, shared)
        yield values


def _workbook_rows(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    out_cols = ["source_file", "row_number", "error", *columns]
    for batch in batches:
        for path in batch["path"]:
            buf = []
            try:
                with _open_path(path) as handle, zipfile.ZipFile(handle) as book:
                    rows = _sheet_rows(book)
                    places = {name: i for i, name in next(rows, {}).items() if name is not None}
                    for n, row in enumerate(rows, start=1):
                        buf.append([path, n, None, *[row.get(places.get(c)) for c in columns]])
                        if len(buf) >= BATCH_ROWS:
                            yield pd.DataFrame(buf, columns=out_cols)
                            buf = []
            except Exception as exc:
                buf.append([path, None, f"{type(exc).__name__}: {exc}", *([None] * len(columns))])
            yield pd.DataFrame(buf, columns=out_cols)


def read_workbooks(spark: SparkSession, path: str, columns: list[str], glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every ``.xlsx`` workbook under ``path``, first row as header, selected columns as text.

    Sheets are read row by row, so only a workbook's list of shared strings has to fit in memory. A workbook that cannot be
    read to its end gives a row with ``error`` set after those read.
    """
    files = list_files(spark, path, glob).select("path")
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_number", T.LongType()),
                           T.StructField("error", T.StringType())] + [T.StructField(c, T.StringType()) for c in columns])
    return files.repartition(n, "path").mapInPandas(lambda it: _workbook_rows(it, columns), schema)


def _strip_tags(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"<[^>]*>", ""))


def extract_html_table(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> tuple[DataFrame, DataFrame]:
    """Rows of the first ``<table>`` of each page as ``(spl_acceptable_term, code)``, header rows skipped.

    Returns (pairs, rejects): a data row without exactly two cells is rejected with its page and position.
    """
    table = F.regexp_extract(F.col(html_col), r"(?is)<table[^>]*>(.*?)</table>", 1)
    rows = pages.select(id_col, F.posexplode(F.regexp_extract_all(table, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)).alias("row_position", "_tr"))
    rows = rows.where(~F.col("_tr").rlike(r"(?is)<th[\s>]"))
    cells = rows.withColumn("_cells", F.regexp_extract_all("_tr", F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1))
    good = cells.where(F.size("_cells") == 2).select(
        id_col, "row_position",
        unescape_html(_strip_tags(F.col("_cells")[0])).alias("spl_acceptable_term"),
        unescape_html(_strip_tags(F.col("_cells")[1])).alias("code"),
    )
    bad = cells.where(F.size("_cells") != 2).select(id_col, "row_position", F.size("_cells").alias("cells"))
    return good, bad


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a link against its page address: absolute links stay, ``//`` and ``/`` take the page's origin,
    others are relative to the page's folder."""
    origin = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]+)", 1)
    scheme = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*):", 1)
    folder = F.regexp_replace(base, r"[^/]*$", "")
    return (
        F.when(href.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .otherwise(F.concat(folder, href))
    )


def extract_links(pages: DataFrame, suffix: str | None = None, contains: str | None = None, download_prefix: str | None = None,
                  first_only: bool = False, max_links: int | None = None, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Download links of each page, chosen by ``href`` suffix, ``href`` substring or ``download`` attribute prefix.

    Links are resolved against the page address. With a suffix selector, a page with more than ``max_links``
    matches yields nothing (a guard against a changed page layout). ``first_only`` keeps the first match per page.
    """
    anchors = F.regexp_extract_all(F.col(html_col), F.lit(r"(?is)(<a\s[^>]*>)"), 1)
    exploded = pages.select(url_col, F.posexplode(anchors).alias("link_position", "_a"))
    href = F.regexp_extract("_a", r"(?is)href\s*=\s*[\"']([^\"']*)[\"']", 1)
    download = F.regexp_extract("_a", r"(?is)download\s*=\s*[\"']([^\"']*)[\"']", 1)
    cond = F.lit(True)
    if suffix is not None:
        cond = cond & F.lower(href).endswith(suffix.lower())
    if contains is not None:
        cond = cond & href.contains(contains)
    if download_prefix is not None:
        cond = cond & download.startswith(download_prefix)
    links = exploded.where(cond & (href != "")).select(url_col, "link_position", href.alias("href"),
                                                       resolve_url(F.col(url_col), href).alias("link"))
    counts = links.groupBy(url_col).agg(F.count(F.lit(1)).alias("_n"), F.min("link_position").alias("_first"))
    links = links.join(counts, url_col)
    if suffix is not None and max_links is not None:
        links = links.where(F.col("_n") <= max_links)
    if first_only:
        links = links.where(F.col("link_position") == F.col("_first"))
    return links.drop("_n", "_first")
