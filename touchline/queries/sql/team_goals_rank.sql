SELECT team_name, team_code, count(*) AS total_goals,
       dense_rank() OVER (ORDER BY count(*) DESC)::INT AS rank,
       if(rank = 1, 'Yes', 'No') AS is_top_team
FROM goals
GROUP BY team_name, team_code
