WITH runs AS (
    SELECT collection, project, make_timestamp(epoch_us(max(fetched_at))) AS ended,
           epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS micros, count(*) AS requests
    FROM api_pages WHERE project IS NOT NULL GROUP BY ALL
)
SELECT collection, project, unnest(['Report Title', 'Run Date', 'Run Duration', 'Requests']) AS label,
       unnest([
           'Project ' || project || ' Report.',
           strftime(ended, '%d-%b-%Y %I:%M %p'),
           concat(micros // 3600000000, ' hours, ', micros // 60000000 % 60, ' minutes, ',
                  round((micros % 60000000) * 0.000001, 1), ' seconds'),
           requests::VARCHAR
       ]) AS value
FROM runs
