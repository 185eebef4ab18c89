WITH projects AS (
    SELECT DISTINCT collection, name AS project FROM listed
    WHERE resource = 'projects' AND name <> ''
      AND collection IN (SELECT collection FROM accepted_rows WHERE form = 'collection_scope')
), found AS (
    SELECT collection, project, repo AS repository_name, replace(name, 'refs/heads/', '') AS branch_name
    FROM (SELECT DISTINCT collection, project, repo, name FROM git_refs) r
    WHERE starts_with(name, 'refs/heads/')
      AND EXISTS (FROM listed l WHERE resource = 'repositories' AND l.collection = r.collection
                                  AND l.project = r.project AND l.name = r.repo)
    UNION ALL
    SELECT DISTINCT collection, project, 'TFVC',
           '$/' || project || ' [root]' FROM good_pages WHERE resource = 'tfvc_branches'
    UNION ALL
    SELECT collection, project, 'TFVC', coalesce(nullif(name, ''), nullif(path, ''), 'Unnamed Branch')
    FROM (SELECT DISTINCT collection, project, name,
        text{element -> 'path'} AS path FROM listed WHERE resource = 'tfvc_branches')
)
SELECT collection, project AS project_name, repository_name,
       branch_name FROM found JOIN projects USING (collection, project)
