-- uses: split_order_address
SELECT * FROM split_order_address WHERE address_kind = 'civilian'
