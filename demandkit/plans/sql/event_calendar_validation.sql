WITH r AS (SELECT event_name, start_date, end_date, count(*) AS copies FROM event_calendar GROUP BY ALL),
s AS (SELECT *, CASE WHEN event_name IS NULL THEN 'unnamed' WHEN end_date < start_date THEN 'reversed'
                     WHEN year(start_date) <> year(end_date) THEN 'crosses_year' ELSE 'usable' END AS status FROM r),
cells AS (SELECT event_name, start_date, end_date, year(start_date) AS y,
                 unnest(range(CAST((dayofyear(start_date) + dayofweek(date_trunc('year', start_date)) - 1) // 7 + 1 AS INTEGER), CAST((dayofyear(end_date) + dayofweek(date_trunc('year', end_date)) - 1) // 7 + 1 AS INTEGER) + 1)) AS w FROM s WHERE status = 'usable'),
cnt AS (SELECT y, w, count(*) AS k FROM cells GROUP BY y, w),
ov AS (SELECT cells.event_name, cells.start_date, cells.end_date, max(cnt.k > 1) AS overlaps
       FROM cells JOIN cnt ON cells.y = cnt.y AND cells.w = cnt.w GROUP BY ALL)
SELECT s.event_name, s.start_date, s.end_date, s.copies, s.status, coalesce(ov.overlaps, false) AS overlaps
FROM s LEFT JOIN ov ON s.event_name = ov.event_name AND s.start_date = ov.start_date AND s.end_date = ov.end_date
