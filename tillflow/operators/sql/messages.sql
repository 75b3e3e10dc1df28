-- uses: parsed_rows
SELECT * FROM parsed_rows WHERE origin = 'topic'
