-- Save the rule-based tariff as an opaque predictor, load it again, and price every request with it.
WITH $requests
SELECT request_id, $tariff FROM requests
