-- uses: gold_county_rankings of bronze_rows
SELECT * FROM gold_county_rankings_of_bronze_rows
