WITH events AS (
    SELECT id, if(process_name = 'extract', 'transform', 'aggregate_presentation') AS stage, end_time AS moment, 1 AS step
    FROM etl_log WHERE process_name IN ('extract', 'transform') AND end_time IS NOT NULL
    UNION ALL
    SELECT id, process_name, start_time, -1 FROM etl_log WHERE process_name IN ('transform', 'aggregate_presentation')
), nested AS (
    SELECT *, row_number() OVER in_order AS place, sum(step) OVER in_order AS waiting
    FROM events
    WINDOW in_order AS (PARTITION BY stage ORDER BY moment, step DESC, -step * id::HUGEINT)
), links AS (
    SELECT ended.id AS earlier, started.id AS later
    FROM (SELECT *, waiting + 1 AS waited FROM nested WHERE step = -1) started
    ASOF JOIN (SELECT * FROM nested WHERE step = 1) ended
        ON started.stage = ended.stage AND started.waited = ended.waiting AND started.place > ended.place
    WHERE epoch_us(started.moment) - epoch_us(ended.moment) <= 60e6
)
SELECT e.id AS extract_id, t.id AS transform_id, a.id AS aggregate_id, e.start_time,
    list_count([e.id, t.id, a.id]) AS runs,
    CASE WHEN 'failed' IN (e.status, t.status, a.status) THEN 'failed'
        WHEN e.status = 'success' AND t.status = 'success' AND a.status = 'success' THEN 'complete'
        ELSE 'unfinished' END AS outcome,
    (epoch_us([e.end_time, t.end_time, a.end_time][runs]) - epoch_us(e.start_time)) / 1e6 AS seconds
FROM etl_log e
LEFT JOIN links x ON x.earlier = e.id LEFT JOIN etl_log t ON t.id = x.later
LEFT JOIN links y ON y.earlier = t.id LEFT JOIN etl_log a ON a.id = y.later
WHERE e.process_name = 'extract'
