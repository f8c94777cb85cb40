WITH headers AS (
    SELECT source_file,
           coalesce(string_split(nullif(replace(
               arg_min(line_text, line_id) FILTER (line_no = 1), '"', ''), ''), ','), []) AS found,
           (SELECT list(column_name)[:37] FROM (DESCRIBE match_records)) AS expected
    FROM match_csv_lines
    GROUP BY source_file
), compared AS (
    SELECT source_file,
           [name FOR name IN expected IF name NOT IN found] AS missing,
           list_distinct([name FOR name IN found IF name NOT IN expected]) AS extra,
           [list_position(found, name) FOR name IN expected IF name IN found] AS places
    FROM headers
)
SELECT source_file,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       places <> list_sort(places) AS reordered,
       if(reordered OR len(missing || extra) > 0, 'WARN', 'PASS') AS status
FROM compared
