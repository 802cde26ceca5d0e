-- Lets a statement supply the rows to score, as a common table expression.
SELECT * FROM own_measures
