-- Type plus each non-empty semicolon-separated item of point types, over documents with status 1.
WITH docs AS (
    SELECT line_no AS doc_id, TRY_CAST(body AS JSON) AS doc FROM geocode_responses
), levels AS (
    SELECT doc_id,
           json_extract_string(doc, '$.status') AS status_text,
           coalesce(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS INTEGER), 0) AS status,
           CASE WHEN json_type(doc, '$.regeocode') = 'OBJECT' THEN json_extract(doc, '$.regeocode') END AS reg
    FROM docs
), poi_lists AS (
    SELECT doc_id, status,
           CASE WHEN json_type(reg, '$.pois') = 'ARRAY' THEN json_extract(reg, '$.pois[*]') END AS items
    FROM levels
), poi_items AS (
    SELECT doc_id, status, unnest(items) AS item FROM poi_lists WHERE items IS NOT NULL
), objects AS (
    SELECT doc_id, status,
           CASE json_type(item, '$.businessarea')
                WHEN 'VARCHAR' THEN json_extract_string(item, '$.businessarea')
                WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(item, '$.businessarea') AS VARCHAR) END AS area,
           CASE WHEN json_type(item, '$.type') = 'VARCHAR' THEN json_extract_string(item, '$.type') END AS type
    FROM poi_items WHERE json_type(item) = 'OBJECT'
), items AS (
    SELECT unnest(string_split(type, ';')) AS item FROM objects WHERE status = 1 AND type IS NOT NULL
)
SELECT 'Type' || item AS tag, count(*) AS n FROM items WHERE item <> '' GROUP BY item
