-- Every request cut down to the champion's inputs, in the champion's order.
WITH $requests
SELECT request_id, $features FROM requests
