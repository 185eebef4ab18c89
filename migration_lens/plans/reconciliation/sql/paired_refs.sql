WITH source AS (
    SELECT row_id, name, object_id FROM pairs JOIN seen_refs USING (collection, project, repo)
), target AS (
    SELECT row_id, name, object_id
    FROM pairs JOIN seen_refs r
        ON r.collection = target_collection AND r.project = target_project AND r.repo = target_repo
)
SELECT row_id, name, s.name IS NOT NULL AS in_source, t.name IS NOT NULL AS in_target,
       s.object_id AS source_object_id, t.object_id AS target_object_id
FROM source s FULL JOIN target t USING (row_id, name)
