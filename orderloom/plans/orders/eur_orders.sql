-- uses: enriched_orders
SELECT * FROM enriched_orders WHERE order_currency = 'EUR'
