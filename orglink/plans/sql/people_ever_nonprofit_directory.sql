-- needs: tag_directory_nonprofit
SELECT p.npi, p.last_name, p.first_name, p.grad_year, p.specialty, p.state,
       coalesce(d.h, 0) AS nonprofit_hosp_pc, coalesce(d.g, 0) AS nonprofit_pgp_pc
FROM people p
LEFT JOIN (SELECT npi, max(nonprofit_hosp) AS h, max(nonprofit_pgp) AS g FROM tag_directory_nonprofit
           WHERE npi IS NOT NULL GROUP BY npi) d ON d.npi = p.npi
