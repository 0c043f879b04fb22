SELECT make, count(*) AS n, count(*) FILTER (WHERE difference >= 90) AS n_close,
  CAST(sum(difference) AS DECIMAL(38,2)) AS total_difference, min(difference) AS worst_difference, max(difference) AS best_difference
FROM stored_predictions GROUP BY make
