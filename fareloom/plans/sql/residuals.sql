-- Every finite evaluation pair with its residual, actual minus predicted.
WITH $pairs
SELECT * FROM pairs
