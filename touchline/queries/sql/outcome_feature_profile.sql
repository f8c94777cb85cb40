-- uses: match_features
SELECT feature, count(home_result) - count(value) AS null_count, count(value) AS filled_count,
       nullif(corr(value, strpos('WDL', home_result)), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT home_result, COLUMNS('_form_|_days_rest|meetings|h2h_')::DOUBLE
    FROM (SELECT 1) LEFT JOIN match_features ON true
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (home_result))))
GROUP BY feature
