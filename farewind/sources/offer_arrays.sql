-- Offer responses with their items, which are null if the body is unreadable.
SELECT * EXCLUDE (body, doc),
       CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS items
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM offer_responses)
