SELECT * EXCLUDE (completeness)
FROM kept_rosters
WHERE season IN (SELECT season FROM silver_verdicts WHERE dataset = 'rosters' AND status = 'published')
