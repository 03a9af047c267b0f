-- uses: strict_patterns
SELECT * FROM strict_patterns WHERE controller IS NOT NULL
