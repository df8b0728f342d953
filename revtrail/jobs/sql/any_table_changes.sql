WITH cells AS (
    SELECT o_custkey, o_orderkey, o_orderdate,
           unnest(['o_orderstatus', 'o_totalprice', 'o_orderdate', 'o_orderpriority']) AS column_name,
           nullif(unnest([o_orderstatus, CASE WHEN NOT isnan(o_totalprice) THEN (o_totalprice + 0)::VARCHAR END,
                          o_orderdate::VARCHAR, o_orderpriority]), '') AS exact,
           nullif(unnest([o_orderstatus,
                          CASE WHEN isfinite(o_totalprice) THEN o_totalprice::VARCHAR::DECIMAL(38, 2)::VARCHAR
                               WHEN isinf(o_totalprice) THEN if(o_totalprice > 0, 'Infinity', '-Infinity') END,
                          strftime(o_orderdate, '%Y-%m-%d %H:%M:%S'), o_orderpriority]), '') AS shown
    FROM orders
    WHERE o_custkey IS NOT NULL
)
SELECT o_custkey, o_orderkey, column_name, lag(shown) OVER customer AS old_value, shown AS new_value
FROM cells
WINDOW customer AS (PARTITION BY o_custkey, column_name ORDER BY o_orderdate NULLS LAST, o_orderkey)
QUALIFY row_number() OVER customer > 1 AND exact IS DISTINCT FROM lag(exact) OVER customer
