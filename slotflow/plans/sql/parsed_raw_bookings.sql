WITH parsed AS (
    SELECT
        *,
        CASE WHEN startdatum SIMILAR TO '\d{4}-\d\d-\d\d' AND startdatum >= '0001'
            THEN try_cast(startdatum AS DATE) END AS reservation_date,
        [
            CASE WHEN t SIMILAR TO '(\d|[01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?' THEN try_cast(t AS TIME)
                WHEN t SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' THEN try_cast(t AS TIMESTAMP)::TIME
            END
            FOR t IN [begintijd, eindtijd]
        ] AS times
    FROM court_usage
)
SELECT
    *, times[1] AS starts, times[2] AS ends,
    CASE WHEN reservation_date IS NULL THEN 'unreadable date'
        WHEN starts IS NULL AND begintijd IS NOT NULL THEN 'unreadable start time'
        WHEN ends IS NULL AND eindtijd IS NOT NULL THEN 'unreadable end time'
        WHEN banen[-1] NOT SIMILAR TO '\d' THEN 'unreadable court'
    END AS reason
FROM parsed
