-- needs: link_candidates
SELECT coalesce(y.channel, p.channel) AS channel, coalesce(y.key, p.key) AS key,
       y.entity_id AS year_entity_id, y.shared_npi_count AS year_votes,
       p.entity_id AS pooled_entity_id, p.pooled_votes,
       coalesce(y.entity_id = p.entity_id, false) AS stable
FROM (SELECT channel, key, entity_id, shared_npi_count FROM (
        SELECT *, row_number() OVER (PARTITION BY channel, key ORDER BY shared_npi_count DESC, year, entity_id) AS rn
        FROM link_candidates WHERE shared_npi_count >= 2) WHERE rn = 1) y
FULL JOIN (SELECT channel, key, entity_id, pooled_votes FROM (
        SELECT *, row_number() OVER (PARTITION BY channel, key ORDER BY pooled_votes DESC, entity_id) AS rn
        FROM (SELECT channel, key, entity_id, sum(shared_npi_count) AS pooled_votes
              FROM link_candidates GROUP BY channel, key, entity_id)
        WHERE pooled_votes >= 2) WHERE rn = 1) p
  ON y.channel = p.channel AND y.key = p.key
