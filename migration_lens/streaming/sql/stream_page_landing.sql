SELECT collection, resource, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
       count(*) AS page_count,
       count(objects) AS good,
       count(*) FILTER (status = 200 AND objects IS NULL) AS malformed,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       coalesce(sum(objects), 0)::BIGINT AS element_count
FROM api_pages
LEFT JOIN (SELECT page_id,
    len([e FOR e IN entries IF json_type(e) = 'OBJECT']) AS objects FROM good_pages) USING (page_id)
GROUP BY ALL
