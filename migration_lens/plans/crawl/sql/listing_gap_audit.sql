WITH landed AS (
    SELECT 'git_refs' AS table_name, collection, project, repo, NULL AS branch, page FROM git_refs
    UNION SELECT 'git_commits', collection, project, repo, branch, page FROM git_commits
    UNION SELECT 'git_items', collection, project, repo, branch, page FROM git_items
    UNION SELECT 'tfvc_items', collection, project, NULL, NULL, page FROM tfvc_items
    UNION SELECT 'tfvc_changesets', collection, project, NULL, NULL, page FROM tfvc_changesets
)
SELECT * EXCLUDE (missing), len(missing) AS missing_pages, missing[1]::INT AS first_missing_page
FROM (
    SELECT * EXCLUDE (pages), len(pages) AS landed_pages,
           [page FOR page IN range(list_max(pages)) IF NOT list_contains(pages, page)] AS missing
    FROM (SELECT * EXCLUDE (page), list(page) AS pages FROM landed GROUP BY ALL)
)
