SELECT user_id, order_id, previous_order_id, kept, len(items) - kept AS added,
    len(previous_items) - kept AS dropped, kept / (kept + added + dropped) AS jaccard
FROM (SELECT *, len(list_intersect(items, previous_items)) AS kept FROM ${analytics/basket_steps})
