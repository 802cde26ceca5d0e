WITH offers AS (
    SELECT row_number() OVER () AS offer, *
    FROM job_posting
    JOIN (
        SELECT DISTINCT job_post_id, category_name
        FROM job_category JOIN category USING (category_id)
    ) USING (job_post_id)
    WHERE company_id IS NOT NULL
      AND minimum_years_experience IS NOT NULL
      AND expiry_date >= new_posting_date
      AND average_salary > 1 AND average_salary <= 30000
), compared AS (
    SELECT
        own.offer, own.job_post_id, own.category_name, own.company_id, own.new_posting_date,
        own.minimum_years_experience, own.average_salary,
        count(other.offer) AS open_offers,
        count(*) FILTER (other.average_salary > own.average_salary) AS better_paid_offers,
        coalesce(
            sum(other.number_of_vacancies) FILTER (other.average_salary > own.average_salary), 0
        )::BIGINT AS better_paid_vacancies
    FROM offers own
    LEFT JOIN offers other
      ON other.category_name = own.category_name
     AND other.company_id <> own.company_id
     AND own.new_posting_date BETWEEN other.new_posting_date AND other.expiry_date
     AND other.minimum_years_experience <= own.minimum_years_experience
    GROUP BY ALL
)
SELECT * EXCLUDE (offer) FROM compared
