"""Wardhouse: a clinical data warehouse on Apache Spark.

It loads patient-record exports, transforms them into OMOP Common Data Model tables, maps source
codes to standard concepts, runs data quality checks and cohort queries, and exports FHIR bundles.
"""

__version__ = "0.1.0"
