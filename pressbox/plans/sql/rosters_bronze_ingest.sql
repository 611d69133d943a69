SELECT * REPLACE (season::INT AS season)
FROM rosters
WHERE season NOT IN (SELECT season FROM rosters WHERE gsis_id IS NULL)
