SELECT taxi_type, year(file_month)::INT AS year, month(file_month)::INT AS month,
       count(*) AS landed_rows, sum(total_amount) AS total_amount,
       CASE WHEN issue = 'reissue' THEN 'replaced'
            WHEN source_file IN (SELECT source_file FROM issued_rows WHERE issue = 'reissue')
                THEN 'empty_reissue'
            ELSE 'untouched' END AS outcome
FROM issued_records
GROUP BY taxi_type, file_month, source_file, issue
QUALIFY issue = max(issue) OVER (PARTITION BY source_file)
