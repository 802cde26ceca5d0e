"""Row-level expressions: text cleaning, safe casts, ratios and category field parsing."""
