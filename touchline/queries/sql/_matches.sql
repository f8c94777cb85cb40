-- The valid matches in their latest version.
-- uses: _latest_versions
SELECT *
FROM _latest_versions
WHERE match_id IS NOT NULL AND match_date IS NOT NULL AND home_team <> away_team
  AND home_goals BETWEEN 0 AND 20 AND away_goals BETWEEN 0 AND 20
