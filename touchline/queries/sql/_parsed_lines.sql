-- Each data line's fields as a list of text. In `fields`, numbers are in their plain form and
-- what doesn't parse is null.
WITH split AS (
    SELECT *,
           [nullif(if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)] AS raw
    FROM match_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT *,
       [CASE WHEN i = 12 THEN if(f SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(f AS DATE)::TEXT, NULL)
             WHEN i = 1 THEN if(f SIMILAR TO '[+-]?\d+', try_cast(f AS BIGINT)::TEXT, NULL)
             WHEN i >= 25 AND i NOT IN (31, 34)
                 THEN if(f SIMILAR TO '[+-]?\d+', try_cast(f AS INT)::TEXT, NULL)
             ELSE f END
        FOR f, i IN raw[:37]] AS fields,
       len(raw) <> 37 OR list_count(fields) < list_count(raw) AS malformed
FROM split
