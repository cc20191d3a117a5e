"""DataFrame-to-DataFrame stages: ingest, filters, windows, rules, alert shaping, data-quality reports."""
