-- The last loaded version of each match id, valid or not.
-- uses: _match_versions
SELECT DISTINCT ON (match_id) * FROM _match_versions ORDER BY ingested_at DESC, key_id DESC
