-- The serving table of each trip's most recent prediction, kept up to date from the log.
WITH $most_recent
SELECT * FROM most_recent
