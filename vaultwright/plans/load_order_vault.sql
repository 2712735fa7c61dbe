SELECT o_orderkey AS order_key, md5('order|' || o_orderkey) AS order_hash_key, md5('customer|' || o_custkey) AS customer_hash_key,
       md5('nation|' || c_nationkey) AS nation_hash_key, o_orderstatus AS order_status, o_totalprice AS total_price,
       c_name AS customer_name, c_mktsegment AS market_segment, n_name AS nation_name
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
