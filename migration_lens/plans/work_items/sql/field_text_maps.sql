WITH items AS (
    SELECT *, fields['Custom.Release'] AS release, 'PRODUCT [0-9]{4}[^\n]([0-9])' AS pattern,
           NOT coalesce(contains(fields['System.Description'], '##DONE##'), false) AS merged
    FROM current_items
)
SELECT collection, id,
       CASE WHEN regexp_matches(release, pattern) THEN regexp_replace(release, pattern, '\1', 'g') END AS minor_release,
       CASE WHEN merged THEN concat(fields['System.Description'], ' <br/><br/><h3>Acceptance Criteria</h3>',
                                    fields['Microsoft.VSTS.Common.AcceptanceCriteria'])
            ELSE fields['System.Description'] END AS description,
       merged
FROM items
