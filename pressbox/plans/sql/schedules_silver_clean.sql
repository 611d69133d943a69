SELECT * REPLACE (try_cast(week AS INT) AS week)
FROM kept_schedules
WHERE season IN (SELECT season FROM silver_verdicts WHERE dataset = 'schedules' AND status = 'published')
