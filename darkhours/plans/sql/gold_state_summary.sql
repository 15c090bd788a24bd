-- uses: state_period_summary
SELECT * EXCLUDE (period) FROM state_period_summary WHERE period = 'all' AND state <> 'all'
