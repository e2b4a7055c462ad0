-- Stored schema of the raw table.
SELECT CAST(column_index AS INTEGER) AS position, column_name AS column,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS type,
       true AS nullable
FROM duckdb_columns() WHERE table_name = 'arrivals_raw'
