-- uses: _parsed_lines
SELECT source_file, count(*) FILTER (NOT malformed) AS loaded_rows,
       count(*) FILTER (malformed) AS quarantined_rows,
       min(fields[12]::DATE) FILTER (NOT malformed) AS min_date,
       max(fields[12]::DATE) FILTER (NOT malformed) AS max_date
FROM _parsed_lines
GROUP BY source_file
