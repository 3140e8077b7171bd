-- Non-NULL words and their total length in code points, per list.
SELECT list_id, count(word)::BIGINT AS n_strings, coalesce(sum(length(word)), 0)::BIGINT AS total_length
FROM word_lists GROUP BY list_id
