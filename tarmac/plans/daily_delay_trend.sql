-- Known-delay flights, late minutes and truncated mean per flight date.
WITH f AS (
  SELECT TRY_CAST(printf('%04d-%02d-%02d',
                         TRY_CAST(trim(year, ' ') AS INTEGER),
                         TRY_CAST(trim(month, ' ') AS INTEGER),
                         TRY_CAST(trim(day_of_month, ' ') AS INTEGER)) AS DATE) AS flight_date,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+')
    AND regexp_full_match(trim(month, ' '), '[0-9]+')
    AND regexp_full_match(trim(day_of_month, ' '), '[0-9]+')
), g AS (
  SELECT flight_date, count(*)::BIGINT AS n_flights,
         coalesce(sum(CASE WHEN d > 0 THEN d END), 0)::BIGINT AS total_delay
  FROM f WHERE d IS NOT NULL AND flight_date IS NOT NULL GROUP BY flight_date
)
SELECT flight_date, n_flights, total_delay, (total_delay // n_flights)::BIGINT AS avg_delay FROM g
