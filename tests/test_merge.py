"""Flood collapse, conflict flags and the two-source merge."""

from decimal import Decimal

from geoledger.operators import merge

FLOOD = (
    "extract_id string, source_file string, source_position int, object_id bigint, contract_id string, "
    "description string, infra_type string, type_of_work string, reported_region string, "
    "reported_province string, reported_municipality string, deo string, abc decimal(18,2), "
    "contract_cost decimal(18,2), infra_year int, start_date date, completion_date date, contractor string, "
    "latitude double, longitude double, run_id string"
)
PROJECTS = (
    "contract_id string, description string, category string, status string, reported_budget decimal(18,2), "
    "amount_paid decimal(18,2), progress decimal(7,3), infra_year int, program_name string, "
    "source_of_funds string, contractor string, start_date date, completion_date date, reported_region string, "
    "deo string, latitude double, longitude double, run_id string"
)


def flood_row(oid, cid, desc=None, abc=None, cost=None, lat=None, pos=0, extract="e", run="r1"):
    return (extract, "f", pos, oid, cid, desc, None, None, None, "prov", None, None,
            None if abc is None else Decimal(abc), None if cost is None else Decimal(cost), None, None, None,
            None, lat, None, run)


def project_row(cid, desc=None, category=None, lat=None, lon=None):
    return (cid, desc, category, "s", Decimal("10"), Decimal("5"), None, None, None, None, None, None, None,
            None, None, lat, lon, "pr")


def test_collapse_takes_one_row_and_counts_all(spark):
    flood = spark.createDataFrame([
        flood_row(5, "C1", desc=None, abc="1.50", lat=7.0),
        flood_row(9, "C1", desc="later", abc="1.5", run="r2"),
        flood_row(3, "C2", desc="b", pos=1, extract="z"),
        flood_row(3, "C2", desc="a", pos=0, extract="a"),
        flood_row(1, " ", desc="blank"),
        flood_row(2, None, desc="null"),
        flood_row(4, "c1", desc="case"),
    ], FLOOD)
    rows = {r.contract_id: r for r in merge.collapse_flood_contracts(flood, with_conflict_flag=True).collect()}
    assert set(rows) == {"C1", "C2", "c1"}
    assert rows["C1"].first_object_id == 5 and rows["C1"].flood_description is None
    assert rows["C1"].flood_latitude == 7.0 and rows["C1"].flood_record_count == 2
    assert rows["C1"].flood_source_run_id == "r2" and rows["C1"].flood_value_conflict_flag is False
    assert rows["C2"].flood_description == "a"


def test_conflicts_count_distinct_non_null_values(spark):
    flood = spark.createDataFrame([
        flood_row(1, "A", abc="1000.50", cost="1"), flood_row(2, "A", abc="1000.5", cost=None),
        flood_row(3, "B", abc="1", cost="2"), flood_row(4, "B", abc="2", cost="2"),
        flood_row(5, "C"),
    ], FLOOD)
    rows = {r.contract_id: tuple(r)[1:] for r in merge.flood_value_conflicts(flood).collect()}
    assert rows == {"A": (1, 1, False), "B": (2, 1, True), "C": (0, 0, False)}


def test_merge_survivorship_and_provenance(spark):
    projects = spark.createDataFrame([
        project_row("A", desc=None, lat=5.0, lon=None), project_row("B", desc="pb", category="Roads"),
    ], PROJECTS)
    flood = spark.createDataFrame([
        flood_row(1, "A", desc="fa", lat=6.0), flood_row(2, "F", desc="ff", abc="3"),
    ], FLOOD)
    collapsed = merge.collapse_flood_contracts(flood, with_conflict_flag=True)
    rows = {r.contract_id: r for r in merge.merge_sources(projects, collapsed).collect()}
    assert rows["A"].project_source == "BOTH" and rows["A"].description == "fa"
    assert rows["A"].latitude == 5.0 and rows["A"].category == "Flood Control and Drainage"
    assert rows["B"].project_source == "DPWH" and rows["B"].flood_record_count == 0
    assert rows["B"].flood_value_conflict_flag is False and rows["B"].category == "Roads"
    assert rows["F"].project_source == "FLOOD" and rows["F"].reported_budget is None
    assert rows["F"].flood_abc == Decimal("3.00") and rows["F"].reported_province == "prov"
    only = [r.contract_id for r in merge.flood_only_contracts(collapsed, projects).collect()]
    assert only == ["F"]
    recon = merge.reconcile_merge(projects, merge.flood_only_contracts(collapsed, projects),
                                  merge.merge_sources(projects, collapsed)).first()
    assert tuple(recon) == (2, 1, 3, 3, 0, 0.0)
