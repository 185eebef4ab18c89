WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY owner) AS size
    FROM (SELECT DISTINCT [collection, project, repo] AS owner, object_id FROM seen_git_files WHERE object_id <> '')
)
SELECT a.owner[1] AS collection_a, a.owner[2] AS project_a, a.owner[3] AS repo_a,
       b.owner[1] AS collection_b, b.owner[2] AS project_b, b.owner[3] AS repo_b,
       count(*) AS shared_objects, count(*) / (a.size + b.size - count(*)) AS similarity
FROM contents a JOIN contents b ON a.object_id = b.object_id AND a.owner < b.owner
GROUP BY a.owner, b.owner, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
