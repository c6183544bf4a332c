"""Source contracts and business rules, stated once as plain values.

The field lists, header aliases, default category and coordinate bounds below are
the contract the landed sources are checked against and the rules the silver tables
apply. They are data, so a different deployment can pass its own instances.
"""

from __future__ import annotations

from dataclasses import dataclass

# Keys every project-API record must carry (matched exactly, case-sensitive).
PROJECT_REQUIRED_FIELDS: tuple[str, ...] = (
    "amountPaid", "budget", "category", "completionDate", "contractId", "contractor",
    "description", "infraYear", "latitude", "location", "longitude", "programName",
    "progress", "sourceOfFunds", "startDate", "status",
)
# Keys the nested project `location` object must carry.
PROJECT_LOCATION_FIELDS: tuple[str, ...] = ("region", "province")

# Attributes every flood-layer feature's properties must carry, besides the layer's id field.
FLOOD_REQUIRED_FIELDS: tuple[str, ...] = (
    "ABC", "CompletionDateActual", "ContractCost", "ContractID", "Contractor",
    "DistrictEngineeringOffice", "InfraYear", "Latitude", "Longitude", "Municipality",
    "ProjectComponentID", "ProjectDescription", "ProjectID", "Province", "Region",
    "StartDate", "TypeofWork", "infra_type",
)

# Page size assumed for a flood extract that landed no pages.
DEFAULT_FLOOD_PAGE_SIZE = 1000
# Highest page number a paged download may reach.
DEFAULT_MAX_PAGES = 10_000
# Minimum rows of the statistical population release.
DEFAULT_POPULATION_MIN_ROWS = 40_000
DEFAULT_POPULATION_YEAR = 2024
# Rows searched for the workbook header, per sheet.
HEADER_SEARCH_ROWS = 25


@dataclass(frozen=True)
class HeaderField:
    name: str
    required: bool
    aliases: tuple[str, ...]


# Canonical place fields of the code workbook and the header spellings accepted for each.
PLACE_HEADER_FIELDS: tuple[HeaderField, ...] = (
    HeaderField("psgc_code", True, ("10-digit PSGC", "10 digit PSGC", "PSGC Code", "Code")),
    HeaderField("name", True, ("Name", "Name of LGU", "Geographic Name")),
    HeaderField("geographic_level", True, ("Geographic Level", "Geo Level", "Level")),
    HeaderField("correspondence_code", False, ("Correspondence Code",)),
    HeaderField("old_name", False, ("Old Name", "Previous Name")),
    HeaderField("city_classification", False, ("City Class", "City Classification")),
    HeaderField("income_classification", False, ("Income Classification",)),
    HeaderField("urban_rural", False, ("Urban / Rural", "Urban/Rural", "Urban or Rural")),
    HeaderField("population_2024", False, ("2024 Population", "Population 2024")),
)
PLACE_FIELDS: tuple[str, ...] = tuple(f.name for f in PLACE_HEADER_FIELDS)


@dataclass(frozen=True)
class ProjectRules:
    """Silver-project rules: the category given to flood-only contracts and review bounds."""

    default_flood_category: str = "Flood Control and Drainage"
    min_latitude: float = 4.0
    max_latitude: float = 22.0
    min_longitude: float = 116.0
    max_longitude: float = 127.0
    min_progress: float = 0.0
    max_progress: float = 100.0
    # Place levels whose shapes may receive projects (substring test on the master's level).
    matchable_levels: tuple[str, ...] = ("city", "municipality", "town")
    # Grid cell size, in degrees, of the point-in-polygon join.
    grid_size: float = 0.125


DEFAULT_RULES = ProjectRules()

PROJECT_SOURCE_DPWH = "DPWH"
PROJECT_SOURCE_FLOOD = "FLOOD"
PROJECT_SOURCE_BOTH = "BOTH"
