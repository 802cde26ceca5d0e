"""Load string-typed exports into clean tables: normalisation, quality reports, merges, history."""
