-- uses: team_matches
WITH RECURSIVE usages AS (
    SELECT DISTINCT team_id, team FROM team_matches WHERE team_id IS NOT NULL
), reachable(team_id, other_id) AS (
    SELECT team_id, team_id FROM usages
    UNION
    SELECT reachable.team_id, namesake.team_id
    FROM reachable
    JOIN usages ON usages.team_id = other_id
    JOIN usages AS namesake ON namesake.team = usages.team
)
SELECT team_id, count(DISTINCT team) AS name_count, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(count(*)) OVER (PARTITION BY group_id)::BIGINT AS group_matches
FROM team_matches
JOIN (SELECT team_id, min(other_id) AS group_id FROM reachable GROUP BY team_id) USING (team_id)
GROUP BY team_id, group_id
