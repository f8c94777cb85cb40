SELECT *,
       CASE WHEN matches_played > 0
            THEN dense_rank() OVER (ORDER BY clinical_score DESC NULLS LAST)::INT END AS rank,
       if(rank = 1, 'Yes', 'No') AS is_best_clinical_team,
       dense_rank() OVER (ORDER BY penalty_conversion_rate)::INT AS waste_rank,
       if(waste_rank = 1, 'Yes', 'No') AS is_most_wasteful_team
FROM (
    SELECT team_id, team_name, team_code, year(match_date)::INT AS year,
           count(*) AS total_penalties, count(*) FILTER (converted = 1) AS penalties_scored,
           total_penalties - penalties_scored AS penalties_missed,
           count(DISTINCT match_id) AS matches_played,
           min(match_date) AS first_match_date, max(match_date) AS last_match_date,
           round(100 * penalties_scored / count(*)) / 100 AS penalty_conversion_rate,
           round(100 * count(*) / nullif(matches_played, 0)) / 100 AS penalties_per_match,
           round(500 * penalty_conversion_rate + 200 * penalties_per_match) / 100 AS clinical_score,
           CASE WHEN penalty_conversion_rate >= 0.85 THEN 'Highly Clinical'
                WHEN penalty_conversion_rate >= 0.65 THEN 'Average'
                ELSE 'Wasteful' END AS clinical_type
    FROM penalty_kicks
    GROUP BY team_id, team_name, team_code, year
)
