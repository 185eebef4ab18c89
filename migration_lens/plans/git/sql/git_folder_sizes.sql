SELECT collection, project, repo, branch, folder, count(*) AS file_count,
       sum(coalesce(size, 0))::BIGINT AS total_bytes, max(coalesce(size, 0)) AS largest_bytes
FROM (
    SELECT *, unnest(list_distinct(['/'] || [left(path, n) FOR n IN range(1, length(path)) IF path[n + 1] = '/']))
        AS folder
    FROM seen_git_files
)
GROUP BY ALL
