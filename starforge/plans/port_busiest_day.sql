-- Each admission port's busiest arrival day (earliest on ties) and its distinct arrivals overall.
WITH dated AS (
    SELECT i94port AS port_code, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS day, cicid
    FROM arrival_records
    WHERE i94port IS NOT NULL AND arrdate IS NOT NULL AND NOT isnan(arrdate)
), daily AS (
    SELECT port_code, day, count(DISTINCT cicid) AS arrivals FROM dated GROUP BY port_code, day
), busiest AS (
    SELECT port_code, day AS busiest_date, arrivals FROM daily
    QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, day ASC) = 1
), totals AS (
    SELECT port_code, count(DISTINCT cicid) AS port_total FROM dated GROUP BY port_code
)
SELECT b.port_code, b.busiest_date, b.arrivals, t.port_total
FROM busiest b JOIN totals t ON b.port_code = t.port_code
