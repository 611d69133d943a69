WITH cleaned AS (
    SELECT * REPLACE (
        season::INT AS season,
        upper(trim(official_role, ' ')) AS official_role,
        trim(official_name, ' ') AS official_name
    )
    FROM officials
    WHERE season NOT IN (SELECT season FROM officials WHERE game_id IS NULL OR official_role IS NULL)
),
kept AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY season, game_id, official_role ORDER BY record_id DESC) = 1
)
SELECT * FROM kept
WHERE season IN (SELECT season FROM kept GROUP BY ALL HAVING 10 * count(official_id) >= 9 * count(*))
