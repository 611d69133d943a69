SELECT *
FROM plays
WHERE season IN (SELECT season FROM silver_verdicts WHERE dataset = 'pbp' AND status = 'published')
