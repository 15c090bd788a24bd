-- uses: gold_state_summary of first_year_rows, gold_state_summary of bronze_rows
SELECT 1 AS run_no, * FROM gold_state_summary_of_first_year_rows
UNION ALL
SELECT 2 AS run_no, * FROM gold_state_summary_of_bronze_rows
