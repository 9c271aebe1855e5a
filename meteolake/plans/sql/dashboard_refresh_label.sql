-- Each refresh labelled with its UTC wall-clock minute.
SELECT request_id,
       strftime(timezone('UTC', requested_at), '%Y-%m-%d %H:%M') AS as_of,
       'Current Refresh Time: ' || strftime(timezone('UTC', requested_at), '%Y-%m-%d %H:%M') AS caption
FROM (SELECT DISTINCT request_id, requested_at FROM view_requests)
