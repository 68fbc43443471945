-- Each trip's most recently logged finite prediction, and when it was first predicted.
WITH $most_recent
SELECT * FROM most_recent
