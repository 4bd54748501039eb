SELECT request_id, target_month, status,
       if(status = 'accepted', list_unique(chosen), NULL)::INT AS file_count,
       if(status = 'accepted', found_rows, NULL) AS raw_rows
FROM judged_requests
