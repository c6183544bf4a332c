"""Workbook header discovery and canonical rows over text cells."""

from geoledger.operators import headers

CELLS = "file_name string, sheet string, row int, col int, value string"


def cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_header_below_a_note_row(spark):
    wb = "landing/Places-Publication.xlsx"
    df = cells(spark, [
        (wb, "PSGC", 1, 1, "Publication note"),
        (wb, "PSGC", 2, 1, "10-digit PSGC"), (wb, "PSGC", 2, 2, "Name"), (wb, "PSGC", 2, 3, "Geographic Level"),
        (wb, "PSGC", 3, 1, "1300000000"), (wb, "PSGC", 3, 2, " NCR\t"), (wb, "PSGC", 3, 3, "Reg"),
        (wb, "PSGC", 5, 1, "  "), (wb, "PSGC", 5, 2, "footnote"),
        (wb, "PSGC", 6, 1, "130000000.0"), (wb, "PSGC", 6, 2, "Next"),
    ])
    layout = headers.detect_header_row(headers.match_header_aliases(df)).collect()
    assert len(layout) == 1
    found = layout[0]
    assert (found.status, found.sheet, found.header_row, found.header_index) == ("found", "PSGC", 2, 1)
    assert found.mapping == {"psgc_code": 1, "name": 2, "geographic_level": 3}
    rows = headers.workbook_canonical_rows(df, headers.detect_header_row(headers.match_header_aliases(df))).collect()
    assert [(r.source_row_number, r.psgc_code, r.name, r.old_name) for r in rows] == [
        (3, "1300000000", "NCR", ""), (6, "130000000.0", "Next", "")]


def test_statuses_and_lock_files(spark):
    df = cells(spark, [
        ("a.xlsx", "S", 1, 1, "Code"), ("a.xlsx", "S", 1, 2, "Name"),
        ("b.xlsx", "S", 1, 1, "Code"), ("b.xlsx", "S", 1, 2, "Name"), ("b.xlsx", "S", 1, 3, "Level"),
        ("b.xlsx", "S", 1, 4, "name"),
        ("c.xlsx", "S", 1, 1, "Code"), ("c.xlsx", "S", 1, 2, "Name"), ("c.xlsx", "S", 1, 3, "Level"),
        ("c.xlsx", "S", 1, 4, "Urban / Rural"), ("c.xlsx", "S", 1, 5, "Urban or Rural"),
        ("d.xlsx", "S", 1, 1, "Code"), ("d.xlsx", "S", 1, 2, "Name"), ("d.xlsx", "S", 1, 3, "Level"),
        ("d.xlsx", "T", 4, 1, "PSGC Code"), ("d.xlsx", "T", 4, 2, "Name of LGU"), ("d.xlsx", "T", 4, 3, "Geo Level"),
        ("e.xlsx", "S", 26, 1, "Code"), ("e.xlsx", "S", 26, 2, "Name"), ("e.xlsx", "S", 26, 3, "Level"),
        ("x/~$lock.xlsx", "S", 1, 1, "Code"),
    ])
    matches = {(r.file_name, r.row): r.status for r in headers.match_header_aliases(df).collect()}
    assert matches[("a.xlsx", 1)] == "missing_required"
    assert matches[("b.xlsx", 1)] == "repeated_header"
    assert matches[("c.xlsx", 1)] == "ambiguous_field"
    assert not any(f.startswith("x/") or f == "e.xlsx" for f, _ in matches)
    detected = {r.file_name: r.status for r in headers.detect_header_row(headers.match_header_aliases(df)).collect()}
    assert detected == {"a.xlsx": "none", "b.xlsx": "none", "c.xlsx": "ambiguous", "d.xlsx": "several"}


def test_workbook_selection(spark):
    df = cells(spark, [
        ("p/Codes-Publication.xlsx", "S", 1, 1, "x"), ("p/Codes-Publication-Summary.xlsx", "S", 1, 1, "x"),
        ("p/~$Codes-Publication.xlsx", "S", 1, 1, "x"),
    ])
    assert [r.file_name for r in headers.select_workbook(df).collect()] == ["p/Codes-Publication.xlsx"]
    two = df.union(cells(spark, [("q/other publication.xlsx", "S", 1, 1, "x")]))
    assert headers.select_workbook(two).count() == 0
    assert [r.file_name for r in headers.select_workbook(two, "other publication.xlsx").collect()] == [
        "q/other publication.xlsx"]
