"""Sources and sinks: raw-table readers, schema checks, ingestion jobs, model publishing."""

from cohortwise.sources.tables import publish_model, read_billing, read_events, read_table, validate_schema

__all__ = ["publish_model", "read_billing", "read_events", "read_table", "validate_schema"]
