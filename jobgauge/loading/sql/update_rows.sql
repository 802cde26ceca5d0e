-- The single postings that were exported again.
SELECT * FROM job_updates
