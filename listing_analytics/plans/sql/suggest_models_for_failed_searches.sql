WITH models AS (
  SELECT model, count(*) AS n, lower(regexp_replace(model, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain
  FROM stored_predictions GROUP BY model
), failed AS (
  SELECT model_search, count(*) AS requests, lower(regexp_replace(model_search, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain
  FROM page_requests
  WHERE model_search <> '' AND model_search <> 'Search Car Model...' AND model_search NOT IN (SELECT model FROM models)
  GROUP BY model_search
), near AS (
  SELECT model_search, model, levenshtein(failed.plain, models.plain)::INTEGER AS distance
  FROM failed, models WHERE levenshtein(failed.plain, models.plain) <= 2
  QUALIFY row_number() OVER (PARTITION BY model_search ORDER BY distance, n DESC, model) = 1
)
SELECT failed.model_search, requests, model AS suggestion, distance
FROM failed LEFT JOIN near ON near.model_search = failed.model_search
