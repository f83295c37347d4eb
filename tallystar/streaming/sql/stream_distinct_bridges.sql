-- uses: bridge_tables_load
SELECT * FROM bridge_tables_load
