-- Least and greatest value and non-NULL count of every double column of the arrival records.
SELECT 'cicid' AS column_name, min(cicid) AS min_value, max(cicid) AS max_value, count(cicid) AS non_null FROM arrival_records
UNION ALL SELECT 'i94yr', min(i94yr), max(i94yr), count(i94yr) FROM arrival_records
UNION ALL SELECT 'i94mon', min(i94mon), max(i94mon), count(i94mon) FROM arrival_records
UNION ALL SELECT 'i94cit', min(i94cit), max(i94cit), count(i94cit) FROM arrival_records
UNION ALL SELECT 'i94res', min(i94res), max(i94res), count(i94res) FROM arrival_records
UNION ALL SELECT 'arrdate', min(arrdate), max(arrdate), count(arrdate) FROM arrival_records
UNION ALL SELECT 'i94mode', min(i94mode), max(i94mode), count(i94mode) FROM arrival_records
UNION ALL SELECT 'depdate', min(depdate), max(depdate), count(depdate) FROM arrival_records
UNION ALL SELECT 'i94bir', min(i94bir), max(i94bir), count(i94bir) FROM arrival_records
UNION ALL SELECT 'i94visa', min(i94visa), max(i94visa), count(i94visa) FROM arrival_records
UNION ALL SELECT 'count', min("count"), max("count"), count("count") FROM arrival_records
UNION ALL SELECT 'biryear', min(biryear), max(biryear), count(biryear) FROM arrival_records
UNION ALL SELECT 'admnum', min(admnum), max(admnum), count(admnum) FROM arrival_records
