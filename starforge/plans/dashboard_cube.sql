WITH records AS (
    SELECT
        cicid,
        CAST(date_trunc('month', DATE '1960-01-01' + CAST(floor(arrdate) AS INT)) AS DATE) AS month,
        i94port AS port_code,
        CAST(TRY_CAST(trunc(i94visa) AS BIGINT) AS VARCHAR) AS visa_category_code,
        CAST(TRY_CAST(trunc(i94res) AS BIGINT) AS VARCHAR) AS residence_country
    FROM arrival_records
)
SELECT
    concat_ws(
        ',',
        CASE WHEN grouping(month) = 0 THEN 'month' END,
        CASE WHEN grouping(port_code) = 0 THEN 'port_code' END,
        CASE WHEN grouping(visa_category_code) = 0 THEN 'visa_category_code' END,
        CASE WHEN grouping(residence_country) = 0 THEN 'residence_country' END
    ) AS grouped_by,
    month, port_code, visa_category_code, residence_country,
    count(DISTINCT cicid) AS arrivals
FROM records
GROUP BY CUBE (month, port_code, visa_category_code, residence_country)
