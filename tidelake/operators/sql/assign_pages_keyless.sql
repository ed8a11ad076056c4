SELECT *,
       (row_number() OVER (
            ORDER BY l_shipdate, l_orderkey NULLS FIRST, l_partkey NULLS FIRST,
                     l_suppkey NULLS FIRST, l_linenumber NULLS FIRST, l_quantity NULLS FIRST,
                     l_extendedprice NULLS FIRST, l_discount NULLS FIRST, l_tax NULLS FIRST,
                     l_returnflag NULLS FIRST, l_linestatus NULLS FIRST) - 1) // 1000 AS page_no
FROM lineitem
WHERE l_shipdate > '1996-01-01 00:00:00'
