-- Every product record with its typed columns and the reason why it cannot load.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS element,
        ['Manufacturer', 'SKU', 'Category', 'Title', 'Details', 'UpdatedOnUTC'] AS needed
    FROM product_records
), compact AS (
    SELECT *,
        list_filter(needed, lambda k: NOT list_contains(json_keys(element), k)) AS absent,
        list_transform(needed, lambda k: regexp_replace(
            json_normalize(coalesce(json_extract(element, '$.' || k), 'null'::JSON)),
            '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g'
        )) AS members
    FROM parsed
), texts AS (
    SELECT *,
        list_transform(members, lambda m: CASE
            WHEN m LIKE '"%' THEN json_extract_string(m, '$') WHEN m <> 'null' THEN m
        END) AS text,
        regexp_extract(
            members[6],
            '^"(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])(\d\d):(\d\d))?)?"$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS stamp
    FROM compact
), typed AS (
    SELECT *,
        try_cast(trim(stamp.day || ' ' || stamp.clock) AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(stamp.sign || stamp.hours AS INT) * 60
                + try_cast(stamp.sign || stamp.minutes AS INT),
            0
        )) AS updated_on
    FROM texts
)
SELECT record_id, file_id, json_text,
    text[1] AS manufacturer, text[2] AS sku, text[3] AS category, text[4] AS title,
    members[5] AS details, updated_on,
    CASE
        WHEN element IS NULL THEN 'invalid_json'
        WHEN json_type(element) <> 'OBJECT' THEN 'not_object'
        WHEN len(absent) > 0 THEN 'missing_keys'
        WHEN updated_on IS NULL THEN 'bad_time'
    END AS reason,
    CASE WHEN reason = 'missing_keys' THEN array_to_string(absent, ',') END AS missing_keys
FROM typed
