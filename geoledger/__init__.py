"""geoledger: contract-checked ingestion and place conformance for public-works data on Spark.

The library turns landed source extracts (paged project-API JSON, paged flood-layer
GeoJSON, a place-code workbook, a statistical population release, boundary files and
a reviewed code-override list) into typed bronze tables, conformed silver tables and
an append-only data-quality history. Every step is a DataFrame function; the jobs in
``geoledger.plans`` wire them into stages with gates that refuse to publish bad data.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
