"""Analytics on the cleaned tables: filters, measures, reports, scores and drill-downs."""
