-- Lets a statement supply pairs of its own, as a common table expression.
SELECT * FROM own_pairs
