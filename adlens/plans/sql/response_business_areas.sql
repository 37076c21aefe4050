-- Ordered names of business-area objects with a name; empty on status 0 or a missing level.
WITH docs AS (
    SELECT line_no AS doc_id, TRY_CAST(body AS JSON) AS doc FROM geocode_responses
), levels AS (
    SELECT doc_id,
           json_extract_string(doc, '$.status') AS status_text,
           coalesce(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS INTEGER), 0) AS status,
           CASE WHEN json_type(doc, '$.regeocode') = 'OBJECT' THEN json_extract(doc, '$.regeocode') END AS reg
    FROM docs
), comps AS (
    SELECT doc_id, status,
           CASE WHEN json_type(reg, '$.addressComponent') = 'OBJECT'
                 AND json_type(reg, '$.addressComponent.businessAreas') = 'ARRAY'
                THEN json_extract(reg, '$.addressComponent.businessAreas[*]') END AS items
    FROM levels
), named AS (
    SELECT doc_id,
           CASE WHEN status = 0 OR items IS NULL THEN []
                ELSE list_transform(
                        list_filter(items, lambda e: json_type(e) = 'OBJECT'
                                                     AND coalesce(json_type(e, '$.name') = 'VARCHAR', false)),
                        lambda e: json_extract_string(e, '$.name')) END AS areas
    FROM comps
)
SELECT doc_id, CAST(areas AS VARCHAR[]) AS areas FROM named
