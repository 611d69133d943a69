SELECT table_name AS dataset, ordinal_position::INT AS ordinal, column_name,
    CASE data_type
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type
FROM information_schema.columns
WHERE table_name IN ('schedules', 'pbp', 'rosters') AND ordinal_position <= 40
