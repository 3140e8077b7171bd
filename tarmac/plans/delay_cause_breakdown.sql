-- Per carrier over late arrivals: known minutes per cause field and late flights with any cause.
WITH r AS (
  SELECT carrier,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(trim(carrier_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(carrier_delay, ' ') AS INTEGER) END AS c1,
         CASE WHEN regexp_full_match(trim(weather_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(weather_delay, ' ') AS INTEGER) END AS c2,
         CASE WHEN regexp_full_match(trim(nas_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(nas_delay, ' ') AS INTEGER) END AS c3,
         CASE WHEN regexp_full_match(trim(security_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(security_delay, ' ') AS INTEGER) END AS c4,
         CASE WHEN regexp_full_match(trim(late_aircraft_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(late_aircraft_delay, ' ') AS INTEGER) END AS c5
  FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+')
)
SELECT carrier, count(*)::BIGINT AS n_late_flights,
       coalesce(sum(c1), 0)::BIGINT AS carrier_minutes,
       coalesce(sum(c2), 0)::BIGINT AS weather_minutes,
       coalesce(sum(c3), 0)::BIGINT AS nas_minutes,
       coalesce(sum(c4), 0)::BIGINT AS security_minutes,
       coalesce(sum(c5), 0)::BIGINT AS late_aircraft_minutes,
       count(*) FILTER (WHERE c1 IS NOT NULL OR c2 IS NOT NULL OR c3 IS NOT NULL
                              OR c4 IS NOT NULL OR c5 IS NOT NULL)::BIGINT AS n_with_cause
FROM r WHERE d > 0 GROUP BY carrier
