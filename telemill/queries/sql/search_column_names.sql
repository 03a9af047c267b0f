-- uses: named_columns
SELECT owner[1] AS account, owner[2] AS search_name, * EXCLUDE (owner)
FROM named_columns WHERE len(owner) = 2
