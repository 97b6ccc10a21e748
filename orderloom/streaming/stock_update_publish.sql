-- uses: stock_update_sink
SELECT * FROM stock_update_sink
