SELECT * REPLACE (season::INT AS season)
FROM schedules
WHERE season NOT IN (SELECT season FROM schedules WHERE game_id IS NULL)
