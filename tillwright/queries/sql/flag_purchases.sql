SELECT seq, event, kind, kind IS NOT DISTINCT FROM 'purchase' AS is_purchase FROM shop
