-- uses: attribute_offers
SELECT *,
       viewed_on_time = 1 AS seen,
       completed_after_viewing = 1 AS earned,
       completed_binary = 1 AND completed_after_viewing = 0 AS unearned
FROM attribute_offers
