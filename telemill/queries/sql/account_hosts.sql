-- Every search account with the host of its service.
SELECT *, source_name AS account,
       nullif(regexp_extract(url, '^\w+://([^/@]*@)?([^:/?#]*)', 2), '') AS host
FROM export_config WHERE kind = 'account'
