-- inputs: observations
SELECT * FROM observations
