-- The export that the loading statements read.
SELECT * FROM jobs_raw
