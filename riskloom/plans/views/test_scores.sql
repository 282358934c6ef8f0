-- The usable scores of the test holdout.
SELECT * FROM usable_scores WHERE holdout = 'test'
