WITH sent AS (
  SELECT model_search, count(*) AS requests FROM page_requests
  WHERE model_search IS NOT NULL AND model_search <> '' AND model_search <> 'Search Car Model...'
  GROUP BY model_search
), matched AS (
  SELECT model, count(*) AS matches FROM stored_predictions GROUP BY model
)
SELECT s.model_search, s.requests, coalesce(m.matches, 0) AS matches
FROM sent s LEFT JOIN matched m ON m.model = s.model_search
