"""Ready-to-run jobs: each reads the raw tables from a folder and returns the
result DataFrame of one report, with the report's standard parameters as
keyword defaults."""
