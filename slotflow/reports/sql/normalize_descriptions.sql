SELECT
    regexp_replace(lower(trim(beschrijving, ' ')), '[ \t\n\v\f\r]+', ' ', 'g') AS description,
    count(*) AS row_count, count(DISTINCT beschrijving) AS spellings
FROM court_usage
GROUP BY ALL
