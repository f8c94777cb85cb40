-- uses: team_matches
SELECT tournament_name, count(DISTINCT match_id) AS total_matches,
       sum(goals_conceded)::BIGINT AS total_goals,
       (SELECT country_name
        FROM _matches
        WHERE tournament_name IS NOT DISTINCT FROM sides.tournament_name
          AND country_name IS NOT NULL
        GROUP BY country_name
        ORDER BY count(*) DESC, country_name
        LIMIT 1) AS host_country,
       count(DISTINCT opponent) AS distinct_teams
FROM team_matches AS sides
GROUP BY tournament_name
