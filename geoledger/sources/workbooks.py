"""Spreadsheet workbooks (.xlsx) as one table of text cells.

An ``.xlsx`` file is a zip archive of XML parts. The binary-file source hands each
workbook to an executor, which unzips it with the standard library and emits one row
per cell that holds text: (file, sheet, row, col, value). Workbooks are processed in
parallel, one file per task at most; no sheet passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.sources.files import relative_path

CELL_SCHEMA = "path string, sheet string, row int, col int, value string"


def _cells_of_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Executor side: unzip each workbook and list its non-empty cells."""
    import io
    import posixpath
    import re
    import zipfile
    import xml.etree.ElementTree as ET

    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    office_rel = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    package_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"
    ref = re.compile(r"^([A-Z]+)([0-9]+)$")

    def column_number(letters: str) -> int:
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        return n

    def text_of(node) -> str:
        return "".join(t.text or "" for t in node.iter(f"{main}t"))

    def cells(path: str, content: bytes):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = set(z.namelist())
            shared = []
            if "xl/sharedStrings.xml" in names:
                root = ET.fromstring(z.read("xl/sharedStrings.xml"))
                shared = [text_of(si) for si in root.iter(f"{main}si")]
            targets = {}
            if "xl/_rels/workbook.xml.rels" in names:
                for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{package_rel}Relationship"):
                    target = rel.get("Target", "")
                    target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
                    targets[rel.get("Id")] = target
            workbook = ET.fromstring(z.read("xl/workbook.xml"))
            for sheet in workbook.iter(f"{main}sheet"):
                part = targets.get(sheet.get(f"{office_rel}id"))
                if part is None or part not in names:
                    continue
                for c in ET.fromstring(z.read(part)).iter(f"{main}c"):
                    m = ref.match(c.get("r", ""))
                    if not m:
                        continue
                    kind = c.get("t")
                    if kind == "inlineStr":
                        node = c.find(f"{main}is")
                        value = text_of(node) if node is not None else ""
                    else:
                        v = c.find(f"{main}v")
                        if v is None or v.text is None:
                            continue
                        value = shared[int(v.text)] if kind == "s" else v.text
                    if value == "":
                        continue
                    yield path, sheet.get("name"), int(m.group(2)), column_number(m.group(1)), value

    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(cells(path, bytes(content)))
        yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "value"])


def scan_workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every text cell of every ``.xlsx`` workbook below ``root``: file_name, sheet, row, col, value.

    Row and column come from the cell reference, so gaps stay gaps; values are kept as
    stored (no trimming, line breaks kept); empty cells are left out.
    """
    # Ship this module's functions by value, so executors need not import the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.xlsx").load(root)
        .select("path", "content")
        .repartition(F.col("path"))
    )
    cells = files.mapInPandas(_cells_of_workbooks, CELL_SCHEMA)
    return cells.select(relative_path("path", root).alias("file_name"), "sheet", "row", "col", "value")
