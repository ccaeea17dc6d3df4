WITH sized AS (
    SELECT *, greatest(coalesce(len(Products), 0), coalesce(len(Quantities), 0)) AS size FROM leads
), items AS (
    SELECT *, unnest(if(size = 0, [NULL], range(1, size + 1)))::INTEGER AS item_no FROM sized
)
SELECT Id, item_no, Products[item_no] AS product, Quantities[item_no] AS quantity FROM items
