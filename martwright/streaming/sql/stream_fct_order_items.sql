-- uses: order_items_enriched
SELECT DISTINCT *
FROM order_items_enriched
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY order_item_key)
