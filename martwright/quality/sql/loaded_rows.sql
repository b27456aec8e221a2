SELECT source_name: 'orders', loaded_at: _loaded_at, _source_file FROM raw_orders
UNION ALL
SELECT 'lineitem', _loaded_at, _source_file FROM raw_lineitem
