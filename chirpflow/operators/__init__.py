"""DataFrame transformations: ingest, archive records, analytics, sketches, lookups, serving."""
