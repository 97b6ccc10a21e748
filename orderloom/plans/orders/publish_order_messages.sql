-- uses: assemble_orders
SELECT * EXCLUDE (checkout_id) FROM assemble_orders
