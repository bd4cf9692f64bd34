"""Data sources and sinks: files, databases and FHIR endpoints."""
