WITH kept AS (
    SELECT record_id, season, posteam, defteam,
        list_bool_or([
            number IS NOT NULL AND try_cast(trunc(number) AS INT) IS NULL FOR number IN [play_id, week, qtr]
        ]) AS bad_cast
    FROM pbp
    WHERE game_id IS NOT NULL AND isfinite(play_id)
        -- DuckDB settles the ranges from Parquet's statistics where it can, and those leave NaN out.
        AND (isnan(down) OR isnan(ydstogo) OR isnan(yardline_100)) IS NOT TRUE
        AND (down BETWEEN 1 AND 4) IS NOT FALSE
        AND (ydstogo BETWEEN 0 AND 99) IS NOT FALSE
        AND (yardline_100 BETWEEN 1 AND 99) IS NOT FALSE
        AND ((play_type IN ('pass', 'run')) IS NOT TRUE OR upper(trim(posteam, ' ')) <> upper(trim(defteam, ' ')))
    QUALIFY row_number() OVER (PARTITION BY season, game_id, trunc(play_id) + 0 ORDER BY record_id DESC) = 1
),
published AS (
    SELECT season FROM kept GROUP BY season
    HAVING NOT bool_or(bad_cast) AND 10 * least(count(posteam), count(defteam)) >= 9 * count(*)
)
SELECT DISTINCT * FROM typed_plays WHERE record_id IN (SELECT record_id FROM kept SEMI JOIN published USING (season))
