SELECT season, game_id, drive,
    first(trim(posteam, ' ') ORDER BY play_id) AS posteam,
    first(yardline_100 ORDER BY play_id) AS start_yardline,
    count(*) AS plays, coalesce(sum(yards_gained), 0)::BIGINT AS yards, count(*) FILTER (first_down) AS first_downs,
    last(
        CASE
            WHEN interception OR fumble_lost THEN 'turnover'
            WHEN touchdown THEN 'touchdown'
            WHEN play_type = 'field_goal' THEN if(kick_result = 'made', 'field_goal', 'missed_field_goal')
            WHEN play_type = 'punt' THEN 'punt'
            WHEN down = 4 AND first_down IS NOT TRUE THEN 'downs'
            ELSE 'other'
        END ORDER BY play_id
    ) AS ending
FROM plays
WHERE drive IS NOT NULL AND play_type IN ('pass', 'run', 'punt', 'field_goal')
GROUP BY season, game_id, drive
