SELECT *,
       CASE WHEN matches_played > 0
            THEN dense_rank() OVER (ORDER BY tactical_score DESC NULLS LAST)::INT END AS rank,
       if(rank = 1, 'Yes', 'No') AS is_best_tactical_team
FROM (
    SELECT team_id, team_name, team_code, year(match_date)::INT AS year,
           count(*) AS total_substitutions, count(DISTINCT match_id) AS matches_played,
           count(*) FILTER (minute_regulation <= 30) AS early_substitutions,
           count(*) FILTER (minute_regulation >= 75) AS late_substitutions,
           count(*) FILTER (coming_on = 1) AS players_in,
           count(*) FILTER (going_off = 1) AS players_out,
           min(match_date) AS first_match_date, max(match_date) AS last_match_date,
           round(100 * count(*) / nullif(matches_played, 0)) / 100 AS subs_per_match,
           round(150 * early_substitutions + 100 * late_substitutions + 200 * subs_per_match) / 100
               AS tactical_score,
           ['Defensive Manager', 'Balanced Strategy', 'Aggressive Manager'][
               2 + sign(early_substitutions - late_substitutions)] AS tactical_type
    FROM substitutions
    GROUP BY team_id, team_name, team_code, year
)
