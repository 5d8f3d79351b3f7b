-- The calendar dimension, without its build time.
-- uses: stage_messages
WITH span AS (
    SELECT min(posted) AS first_day, max(posted) - min(posted) AS days
    FROM (SELECT timezone('UTC', date)::DATE AS posted FROM stage_messages)
)
SELECT date_id,
       year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day,
       strftime(date_id, '%Y%m%d')::INT AS yyyymmdd,
       rpad(dayname(date_id), 9, ' ') AS day_name,
       dayofweek(date_id)::INT AS day_of_week,
       rpad(monthname(date_id), 9, ' ') AS month_name,
       date_id - (isodow(date_id) - 1)::INT AS week_start,
       make_date(year(date_id), month(date_id), 1) AS month_start,
       make_date(year(date_id), 3 * quarter(date_id) - 2, 1) AS quarter_start,
       make_date(year(date_id), 1, 1) AS year_start
FROM (SELECT first_day + unnest(range(days + 1))::INT AS date_id FROM span)
