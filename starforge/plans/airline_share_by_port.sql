-- Each carrier's share of distinct arrivals at each admission port.
WITH flown AS (
    SELECT i94port AS port_code, airline, cicid
    FROM arrival_records WHERE i94port IS NOT NULL AND airline IS NOT NULL
), pairs AS (
    SELECT port_code, airline, count(DISTINCT cicid) AS arrivals FROM flown GROUP BY port_code, airline
), totals AS (
    SELECT port_code, count(DISTINCT cicid) AS port_arrivals FROM flown GROUP BY port_code
)
SELECT p.port_code, p.airline, p.arrivals, p.arrivals / t.port_arrivals AS share
FROM pairs p JOIN totals t ON p.port_code = t.port_code
