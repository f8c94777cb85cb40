-- uses: _parsed_lines
WITH delivered AS (
    SELECT DISTINCT ON (match_id) fields[4] AS match_id, line_id, fields
    FROM _parsed_lines
    WHERE NOT malformed AND fields[4] IS NOT NULL
    ORDER BY delivered_at DESC, line_id DESC
), loaded AS (
    SELECT DISTINCT ON (match_id) match_id, list_value(UNPACK(COLUMNS(*)::TEXT)) AS stored
    FROM match_records
    ORDER BY ingested_at DESC, key_id DESC
), compared AS (
    SELECT match_id, line_id,
           if(stored IS NULL, NULL,
              len([i FOR i IN range(1, 38) IF fields[i] IS DISTINCT FROM stored[i]])) AS changes
    FROM delivered LEFT JOIN loaded USING (match_id)
)
SELECT match_id, line_id,
       CASE WHEN changes IS NULL THEN 'new' WHEN changes = 0 THEN 'unchanged' ELSE 'changed' END
           AS status,
       changes::INT AS changed_fields
FROM compared
