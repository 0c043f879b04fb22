SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
  CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
  (SELECT count(*) FROM listings) AS n_rows,
  CAST(count(*) OVER () AS INTEGER) AS n_cols
FROM (DESCRIBE listings)
