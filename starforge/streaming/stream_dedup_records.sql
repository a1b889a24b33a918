-- Each distinct landed row once.
SELECT DISTINCT * FROM arrival_records
