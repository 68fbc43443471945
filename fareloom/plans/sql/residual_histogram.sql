-- Each run's residuals in 50 equal-width bins.
WITH $pairs,
$binned_pairs
SELECT * FROM histogram
