-- needs: tok
SELECT ein, shard, name, street, zip, substr(zip, 1, 2) AS zip_prefix FROM (
  SELECT ein, shard,
         CASE WHEN name IN (SELECT t FROM tok) THEN NULL ELSE name END AS name,
         CASE WHEN street IN (SELECT t FROM tok) THEN NULL ELSE street END AS street,
         CASE WHEN zip IN (SELECT t FROM tok) THEN NULL ELSE zip END AS zip
  FROM exempt_orgs
) WHERE name IS NOT NULL AND street IS NOT NULL AND zip IS NOT NULL
