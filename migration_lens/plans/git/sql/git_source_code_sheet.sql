WITH latest AS (
    SELECT * FROM seen_commits
    QUALIFY row_number() OVER (PARTITION BY collection, project, repo, branch ORDER BY page, ordinal) = 1
), touched AS (
    SELECT collection, project, repo, path, count(DISTINCT commit_id) AS commits
    FROM (SELECT *, unnest(changed_paths) AS path FROM git_commits WHERE commit_id <> '') GROUP BY ALL
)
SELECT collection, project, repo, branch, last_segment{path} AS file_name, if(folder, 'Folder', 'File') AS file_type,
       (len(string_split(path, '/')) - 2)::INT AS folder_level, path, if(folder, 0, coalesce(size, 0)) AS size_bytes,
       author.date AS last_modified, author.name AS author, comment AS comments, commit_id,
       if(folder, 0, coalesce(commits, 0)) AS commit_count
FROM seen_git_items
JOIN latest USING (collection, project, repo, branch)
LEFT JOIN (SELECT DISTINCT * FROM git_blobs) USING (object_id)
LEFT JOIN touched USING (collection, project, repo, path)
