WITH links AS (
    SELECT DISTINCT collection, id, relation.url, TRY_CAST(last_segment{relation.url} AS BIGINT) AS changeset_id
    FROM item_relations
    WHERE relation.rel = 'ArtifactLink'
      AND regexp_full_match(relation.url, 'vstfs:///VersionControl/Changeset/[0-9]{1,18}')
), owners AS (
    SELECT c.collection, changeset_id, path, coalesce(p.project, string_split(path, '/')[2]) AS owner, target_project
    FROM tfvc_changes c
    LEFT JOIN pairs p ON form = 'tfvc_migration' AND p.collection = c.collection
        AND starts_with(path, '$/' || p.project) AND ltrim(substr(path, length(p.project) + 3), '/') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY c.collection, changeset_id ORDER BY length(p.project) DESC NULLS LAST, owner NULLS LAST
    ) = 1
)
SELECT collection, id, url, changeset_id, owner AS source_project, target_project,
       CASE WHEN path IS NULL THEN 'unknown changeset' WHEN target_project IS NULL THEN 'unmapped'
            ELSE 'in snapshot' END AS status
FROM links LEFT JOIN owners USING (collection, changeset_id)
