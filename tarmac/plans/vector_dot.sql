-- Exact dot product per vector pair; shape mismatches, NULL entries and overflow are rejected.
WITH c AS (
  SELECT pair_id,
         CASE WHEN left_vec IS NOT NULL AND right_vec IS NOT NULL
                   AND len(left_vec) = len(right_vec)
                   AND NOT coalesce(list_bool_or(list_transform(left_vec, lambda x: x IS NULL)), false)
                   AND NOT coalesce(list_bool_or(list_transform(right_vec, lambda x: x IS NULL)), false)
              THEN coalesce(list_sum(list_transform(list_zip(left_vec, right_vec),
                                                    lambda p: p[1]::HUGEINT * p[2]::HUGEINT)), 0::HUGEINT)
         END AS exact
  FROM vector_pairs
)
SELECT pair_id,
       CASE WHEN exact BETWEEN -9223372036854775808 AND 9223372036854775807 THEN exact::BIGINT END AS dot,
       coalesce(exact BETWEEN -9223372036854775808 AND 9223372036854775807, false) AS ok
FROM c
