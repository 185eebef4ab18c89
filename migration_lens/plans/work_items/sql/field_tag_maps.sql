WITH items AS (
    SELECT collection, id, [trimmed{tag} FOR tag IN flatten([
        string_split(coalesce(fields['System.Tags'], ''), ';'),
        ['ScrumState:' || nullif(fields['System.State'], '')],
        [blocked FOR blocked IN [fields['Microsoft.VSTS.CMMI.Blocked']] IF contains(blocked, 'Yes')],
        string_split(coalesce(fields['System.AreaPath'], ''), '\')[4:]
    ])] AS offered
    FROM current_items
)
SELECT collection, id, coalesce(array_to_string(kept, '; '), '') AS tags, len(kept)::INT AS tag_count
FROM (SELECT *, [tag FOR tag, n IN offered IF tag <> '' AND list_position(offered, tag) = n] AS kept FROM items)
