WITH loads AS (
    SELECT id, process_name, start_time, records_loaded, greatest(records_loaded, 0)::VARCHAR AS digits,
        rpad(digits[:2], length(digits)::INT, '0')::BIGINT AS rounded
    FROM etl_log
    WHERE status = 'success' AND records_loaded IS NOT NULL
), histories AS (
    SELECT *, list_sort(list({'rounded': rounded, 'exact': records_loaded}) OVER (
        PARTITION BY process_name ORDER BY start_time::DATE
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )) AS earlier
    FROM loads
), ranges AS (
    SELECT *, greatest(len(earlier) // 20, 1) AS tail, [
        one.exact FOR one IN earlier
        IF one.rounded BETWEEN earlier[1 + tail].rounded AND earlier[-1 - tail].rounded
    ] AS usual
    FROM histories
    WHERE len(earlier) >= 10
)
SELECT id, process_name, start_time, records_loaded, usual[1] AS usual_low, usual[-1] AS usual_high,
    if(records_loaded * 1.5 < usual_low, 'too_few', 'too_many') AS verdict
FROM ranges
WHERE records_loaded * 1.5 < usual_low OR records_loaded > usual_high * 1.5
