"""End-to-end jobs: building and opening a warehouse, a dashboard run and the analyst report."""
