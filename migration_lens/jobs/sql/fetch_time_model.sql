WITH points AS (
    SELECT resource, length(body) / 1000 AS x, elapsed_ms::DOUBLE AS y
    FROM api_pages WHERE status = 200 AND body IS NOT NULL AND elapsed_ms IS NOT NULL
), fitted AS (
    SELECT resource, if(count(DISTINCT x) = 1, 0, covar_pop(x, y) / var_pop(x)) AS ms_per_kchar,
           avg(y) - ms_per_kchar * avg(x) AS base_ms
    FROM points GROUP BY resource
)
SELECT resource, count(*) AS page_count, base_ms, ms_per_kchar,
       sqrt(avg((y - base_ms - ms_per_kchar * x) ** 2)) AS rmse_ms
FROM points JOIN fitted USING (resource) GROUP BY ALL
