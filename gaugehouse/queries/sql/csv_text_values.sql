-- uses: extract_csv_to_staging
-- Each distinct text in the delivered files, with the day and the number that it spells, if any.
SELECT text,
    CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(text) NOT LIKE '0000%'
        THEN try_cast(trim(text) AS DATE) END AS day,
    CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM (SELECT DISTINCT unnest([*COLUMNS(*)]) AS text FROM extract_csv_to_staging)
