-- The key resolution under the column names that dimensions and facts use.
SELECT * FROM int_product_key_resolution
    AS resolution(raw_key, product_id, product_key_resolution_method, product_key_is_resolvable)
