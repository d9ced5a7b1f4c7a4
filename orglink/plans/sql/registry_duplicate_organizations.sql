-- needs: tok
SELECT ein, count(DISTINCT shard) AS shard_count,
       count(DISTINCT name) > 1 AS names_differ,
       count(DISTINCT street) > 1 AS streets_differ,
       count(DISTINCT substr(zip, 1, 2)) > 1 AS zip_blocks_differ
FROM (SELECT ein, shard,
             CASE WHEN name IN (SELECT t FROM tok) THEN NULL ELSE name END AS name,
             CASE WHEN street IN (SELECT t FROM tok) THEN NULL ELSE street END AS street,
             CASE WHEN zip IN (SELECT t FROM tok) THEN NULL ELSE zip END AS zip
      FROM exempt_orgs)
GROUP BY ein
HAVING count(DISTINCT shard) > 1
   AND (count(DISTINCT name) > 1 OR count(DISTINCT street) > 1 OR count(DISTINCT substr(zip, 1, 2)) > 1)
