SELECT collection, project, repo,
       (row_number() OVER (PARTITION BY collection, project, repo ORDER BY size DESC, object_id))::INT AS size_rank,
       object_id, size AS size_bytes, min(path) AS path, count(DISTINCT branch) AS branch_count
FROM seen_git_files WHERE size IS NOT NULL
GROUP BY collection, project, repo, object_id, size
QUALIFY size_rank <= 10
