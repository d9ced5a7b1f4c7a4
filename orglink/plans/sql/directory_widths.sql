-- needs:
SELECT file_year, count(*)::INTEGER AS width
FROM extract_layouts
WHERE file_name = 'directory_' || CAST(file_year AS VARCHAR) || '.csv'
GROUP BY file_year
