-- needs: extract_roster, all_links, link_candidates, extract_channel_residues
SELECT c.channel,
  CASE c.channel WHEN 'hospital' THEN (SELECT count(DISTINCT code7) FROM extract_roster WHERE npi IS NOT NULL)
                 WHEN 'group' THEN (SELECT count(DISTINCT code3) FROM extract_roster WHERE npi IS NOT NULL)
                 ELSE (SELECT count(DISTINCT company1) FROM extract_roster WHERE npi IS NOT NULL) END AS keys_all,
  (SELECT count(*) FROM all_links l WHERE l.channel = c.channel) AS keys_linked,
  (SELECT count(DISTINCT l.key) FROM all_links l JOIN link_candidates k ON k.channel = l.channel AND k.key = l.key
     AND k.shared_npi_count = l.shared_npi_count AND (k.year <> l.year OR k.entity_id <> l.entity_id)
   WHERE l.channel = c.channel) AS keys_tied,
  (SELECT count(*) FROM extract_channel_residues e WHERE e.channel = c.channel) AS residue_rows
FROM (VALUES ('hospital'), ('group'), ('company')) c(channel)
