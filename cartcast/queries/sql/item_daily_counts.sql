-- Events per catalogue item, day and behaviour, once for each of its listings.
SELECT item_id, event_date, behavior, sum(listings)::BIGINT AS cnt FROM item_history GROUP BY ALL
