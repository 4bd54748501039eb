WITH calendar AS (
    SELECT unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE
               AS file_month
    FROM file_sizes
), counted AS (
    SELECT taxi_type, file_month, ifnull(raw_rows, 0) AS raw_rows,
           ifnull(reissue_rows, 0) AS reissue_rows, ifnull(runs, 0) AS accepted_runs
    FROM (SELECT file_month, unnest(['green', 'yellow']) AS taxi_type FROM calendar)
    LEFT JOIN file_sizes USING (taxi_type, file_month)
    LEFT JOIN file_runs USING (taxi_type, file_month)
    LEFT JOIN (SELECT taxi_type, file_month, count(*) AS reissue_rows
               FROM issued_records WHERE issue = 'reissue' GROUP BY ALL)
        USING (taxi_type, file_month)
)
SELECT *, CASE WHEN raw_rows = 0 THEN 'no_file'
               WHEN accepted_runs = 0 THEN 'never_run'
               WHEN reissue_rows > 0 AND accepted_runs = 1 THEN 'reissue_pending'
               ELSE 'current' END AS status
FROM counted
