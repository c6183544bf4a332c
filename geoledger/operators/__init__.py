"""DataFrame operators: audits, workbook layout, bronze typing, conformance, merge, spatial join, quality.

``sql/`` holds independent DuckDB statements of what some audits return, over the landed
tables registered as views under their names; the tests compare the operators with them.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
