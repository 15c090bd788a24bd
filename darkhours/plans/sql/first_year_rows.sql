-- The bronze rows of the files that are loaded first.
-- uses: bronze_rows
SELECT * FROM bronze_rows WHERE starts_with(source_file, 'outages_2022')
