WITH cleaned AS (
    SELECT season::INT AS season, scout_id, record_id,
        trim(player_name, ' ') AS player_name, upper(trim(position, ' ')) AS position,
        CASE
            WHEN regexp_full_match(height_text, ' *[0-9][0-9] *') THEN trim(height_text)::INT
            WHEN regexp_full_match(height_text, ' *[0-9]-(10|11|[0-9]) *')
                THEN 12 * split_part(height_text, '-', 1)::INT + split_part(height_text, '-', 2)::INT
        END AS height_inches,
        if(isfinite(weight), weight, NULL) AS weight,
        if(isfinite(forty), forty, NULL) AS forty,
        if(isfinite(vertical), vertical, NULL) AS vertical,
        if(isfinite(broad_jump), broad_jump, NULL) AS broad_jump,
        if(isfinite(bench), bench, NULL) AS bench
    FROM combine_results
    WHERE season NOT IN (SELECT season FROM combine_results WHERE scout_id IS NULL)
),
kept AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY season, scout_id
        ORDER BY list_count([weight, forty, vertical, broad_jump, bench]) DESC, record_id DESC
    ) = 1
)
SELECT * FROM kept
WHERE season IN (SELECT season FROM kept GROUP BY ALL HAVING 10 * count(position) >= 9 * count(*))
