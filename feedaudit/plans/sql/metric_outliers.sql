-- uses: broken_fences
SELECT * EXCLUDE (metric) FROM broken_fences WHERE metric = 'scrapper_rows'
