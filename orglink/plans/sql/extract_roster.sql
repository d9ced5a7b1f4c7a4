-- needs: tok
SELECT line_no,
       CASE WHEN id IN (SELECT t FROM tok) THEN NULL ELSE id END AS id,
       CASE WHEN npi IN (SELECT t FROM tok) THEN NULL ELSE npi END AS npi,
       CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS year,
       CASE WHEN code7 IN (SELECT t FROM tok) THEN NULL ELSE code7 END AS code7,
       CASE WHEN expl7 IN (SELECT t FROM tok) THEN NULL ELSE expl7 END AS expl7,
       CASE WHEN code3 IN (SELECT t FROM tok) THEN NULL ELSE code3 END AS code3,
       CASE WHEN expl3 IN (SELECT t FROM tok) THEN NULL ELSE expl3 END AS expl3,
       CASE WHEN company1 IN (SELECT t FROM tok) THEN NULL ELSE company1 END AS company1,
       CASE WHEN address1 IN (SELECT t FROM tok) THEN NULL ELSE address1 END AS address1,
       CASE WHEN zip IN (SELECT t FROM tok) THEN NULL ELSE zip END AS zip,
       CASE WHEN expl5 IN (SELECT t FROM tok) THEN NULL ELSE expl5 END AS expl5
FROM roster_extract
