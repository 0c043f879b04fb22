SELECT vin, difference, concat(regexp_replace(regexp_replace(abs(difference)::VARCHAR, '0+$', ''), '\.$', ''), '%') AS accuracy_text FROM stored_predictions
