WITH written AS (
    SELECT collection, project, repo, branch, 'source_code' AS sheet, size_bytes FROM git_source_code_sheet
    UNION ALL SELECT collection, project, repo, branch, 'commits', 0 FROM git_commits_sheet
    UNION ALL SELECT collection, project, repo, NULL, 'tags', 0 FROM git_tags_sheet
    UNION ALL SELECT collection, project, repo, NULL, 'summary', 0 FROM git_scope
)
SELECT collection, project, repo,
       count(*) FILTER (sheet = 'source_code') AS source_code_rows,
       count(*) FILTER (sheet = 'commits') AS commit_rows,
       count(*) FILTER (sheet = 'tags') AS tag_rows,
       sum(size_bytes)::BIGINT AS total_bytes
FROM git_scope JOIN written USING (collection, project, repo)
WHERE branch IS NULL OR len(branches) = 0 OR list_contains(branches, branch)
GROUP BY ALL
