"""DataFrame operators: events, funnels, reports, data quality, sketches and billing models."""
