-- uses: outcome_training_set
WITH scoped AS (
    SELECT 'all' AS scope, strpos('WDL', home_result) - 1 AS code FROM match_features
    UNION ALL
    SELECT split, target_encoded FROM outcome_training_set
), cells AS (
    SELECT scope, unnest(['home_win', 'draw', 'away_win']) AS target_label,
           unnest([0, 1, 2]) AS code
    FROM (SELECT unnest(['all', 'train', 'test']) AS scope)
)
SELECT scope, target_label, count(scoped.code) AS match_count,
       round(1000 * match_count / nullif(sum(match_count) OVER (PARTITION BY scope), 0)) / 1000
           AS share
FROM cells
LEFT JOIN scoped USING (scope, code)
GROUP BY scope, target_label
