-- uses: team_matches
SELECT team, team_code, match_id, match_date, tournament_name, stage_name, opponent, is_home,
       goals_scored, goals_conceded, result, points,
       row_number() OVER career::INT AS team_match_number,
       (match_date - lag(match_date) OVER career)::INT AS days_since_last_match,
       count(*) OVER five AS form_5_matches,
       sum((result = 'W')::INT) OVER five::BIGINT AS form_5_wins,
       sum((result = 'D')::INT) OVER five::BIGINT AS form_5_draws,
       sum((result = 'L')::INT) OVER five::BIGINT AS form_5_losses,
       sum(points) OVER five::BIGINT AS form_5_points,
       round(1000 * form_5_wins / form_5_matches) / 10 AS form_5_win_rate,
       sum(goals_scored) OVER five::BIGINT AS form_5_goals_scored,
       sum(goals_conceded) OVER five::BIGINT AS form_5_goals_conceded,
       round(100 * form_5_goals_scored / form_5_matches) / 100 AS form_5_avg_goals_scored,
       round(100 * form_5_goals_conceded / form_5_matches) / 100 AS form_5_avg_goals_conceded,
       count(*) OVER ten AS form_10_matches,
       sum((result = 'W')::INT) OVER ten::BIGINT AS form_10_wins,
       sum((result = 'D')::INT) OVER ten::BIGINT AS form_10_draws,
       sum((result = 'L')::INT) OVER ten::BIGINT AS form_10_losses,
       sum(points) OVER ten::BIGINT AS form_10_points,
       round(1000 * form_10_wins / form_10_matches) / 10 AS form_10_win_rate,
       sum(goals_scored) OVER ten::BIGINT AS form_10_goals_scored,
       sum(goals_conceded) OVER ten::BIGINT AS form_10_goals_conceded,
       lag(result) OVER career AS prev_result
FROM team_matches
WINDOW career AS (PARTITION BY team ORDER BY match_date, match_id),
       five AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       ten AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
