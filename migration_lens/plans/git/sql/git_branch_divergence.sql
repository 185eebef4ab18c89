WITH branches AS (
    SELECT collection, project, repo, branch, list(commit_id) AS ids, max(instant{author.date}) AS last_activity
    FROM seen_commits GROUP BY ALL
), defaults AS (
    SELECT collection, project, name AS repo,
           regexp_replace(arg_min_null(text{element -> 'defaultBranch'}, place), '^refs/heads/', '') AS branch
    FROM listed WHERE resource = 'repositories' GROUP BY ALL
), trunks AS (
    SELECT * FROM defaults JOIN branches USING (collection, project, repo, branch)
)
SELECT collection, project, repo, b.branch, t.branch AS default_branch,
       len([id FOR id IN b.ids IF NOT list_contains(t.ids, id)]) AS ahead,
       len([id FOR id IN t.ids IF NOT list_contains(b.ids, id)]) AS behind,
       ahead = 0 AS merged, b.last_activity
FROM branches b JOIN trunks t USING (collection, project, repo)
