-- needs: registry_match_rows
SELECT 'name' AS field, zip_prefix, ein, shard, name AS text FROM registry_match_rows
UNION ALL
SELECT 'street', zip_prefix, ein, shard, street FROM registry_match_rows
