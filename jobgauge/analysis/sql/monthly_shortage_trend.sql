WITH months AS (
    SELECT scope AS month_start, category_name, total_job_postings, talent_shortage_signal_score
    FROM {{shortage_components large_categories=category_measures category_pairs=monthly_pairs}}
)
SELECT
    this.*,
    rank() OVER (
        PARTITION BY this.month_start ORDER BY round(this.talent_shortage_signal_score, 9) DESC
    )::INTEGER AS month_rank,
    previous.talent_shortage_signal_score AS previous_score
FROM months this
LEFT JOIN months previous
  ON previous.category_name = this.category_name
 AND previous.month_start + INTERVAL 1 MONTH = this.month_start
