"""DuckDB reference query for the `tasks` job."""

PRIORITIZED_ORDERS = """
    SELECT row_number() OVER (ORDER BY o_orderpriority NULLS LAST, o_orderdate NULLS LAST, o_orderkey) AS position,
           o_orderkey, o_orderpriority
    FROM orders"""
