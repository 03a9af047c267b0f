-- uses: export_run
SELECT * FROM export_run
