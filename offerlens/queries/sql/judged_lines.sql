WITH fields(feed, path, kind, required) AS (
    VALUES ('portfolio', '$.id', 'text', true), ('portfolio', '$.offer_type', 'text', true),
           ('portfolio', '$.difficulty', 'integer', true), ('portfolio', '$.reward', 'integer', true),
           ('portfolio', '$.duration', 'number', true), ('portfolio', '$.channels', 'texts', true),
           ('profile', '$.id', 'text', true), ('profile', '$.gender', 'text', false),
           ('profile', '$.age', 'integer', false), ('profile', '$.became_member_on', 'integer', false),
           ('profile', '$.income', 'number', false),
           ('transcript', '$.person', 'text', true), ('transcript', '$.event', 'text', true),
           ('transcript', '$.time', 'integer', true), ('transcript', '$.value', 'object', false),
           ('transcript', '$.value."offer id"', 'text', false), ('transcript', '$.value.offer_id', 'text', false),
           ('transcript', '$.value.amount', 'number', false), ('transcript', '$.value.reward', 'number', false)
), delivered AS (
    SELECT 'portfolio' AS feed, line_id, file_name, line FROM portfolio_lines
    UNION ALL SELECT 'profile', line_id, file_name, line FROM profile_lines
    UNION ALL SELECT 'transcript', line_id, file_name, line FROM transcript_lines
), parsed AS MATERIALIZED (
    SELECT *, if(json_valid(line), line, 'null') AS doc FROM delivered
), checked AS (
    SELECT *, coalesce(json_type(doc, path), 'NULL') AS found,
           CASE kind
               WHEN 'text' THEN found = 'VARCHAR'
               WHEN 'object' THEN found = 'OBJECT'
               WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               WHEN 'integer' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> path AS INTEGER) IS NOT NULL
               ELSE found = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.channels[*]'))
           END AS fits
    FROM parsed
    JOIN fields USING (feed)
)
SELECT feed, line_id, file_name, line, doc,
       CASE WHEN regexp_full_match(line, '[\s\v\pZ]*') THEN 'blank'
            WHEN json_type(doc) != 'OBJECT' THEN 'malformed'
            WHEN bool_or(required AND found = 'NULL') THEN 'missing_field'
            WHEN bool_or(found != 'NULL' AND NOT fits) THEN 'wrong_type'
            ELSE 'accepted' END AS verdict
FROM checked
GROUP BY feed, line_id, file_name, line, doc
