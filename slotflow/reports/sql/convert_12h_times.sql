WITH written AS (
    SELECT DISTINCT unnest([begintijd, eindtijd]) AS text FROM court_usage
), converted AS (
    SELECT text, CASE
        WHEN text LIKE '%am' AND text NOT LIKE '12:%' THEN rtrim(text, ' am')
        ELSE strftime(try_strptime(upper(replace(text, ' ', '')), '%I:%M:%S%p'), '%H:%M:%S')
    END AS clock
    FROM written
    WHERE text SIMILAR TO '(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d ?[ap]m'
)
SELECT
    venue_id, startdatum, banen, begintijd, eindtijd,
    (SELECT clock FROM converted WHERE text = begintijd) AS start_24h,
    (SELECT clock FROM converted WHERE text = eindtijd) AS end_24h
FROM court_usage
