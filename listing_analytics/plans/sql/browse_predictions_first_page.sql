SELECT CAST(idx AS INTEGER) AS idx, vin, make, model, prediction, price, difference, concat(regexp_replace(regexp_replace(abs(difference)::VARCHAR, '0+$', ''), '\.$', ''), '%') AS accuracy_text, age
FROM (
  SELECT *, row_number() OVER (ORDER BY make ASC NULLS LAST, vin ASC NULLS LAST) AS idx
  FROM stored_predictions 
) WHERE idx <= 50
