"""Oracle SQL (DuckDB dialect) for the landing-folder jobs over ``landing_files``."""

_INGESTED = "(ends_with(path, '.csv') OR ends_with(path, '.json') OR ends_with(path, '.txt'))"

REINGEST_MODIFIED_FILES_SQL = f"""
WITH listed AS (SELECT path, modification_time, length FROM landing_files WHERE {_INGESTED}),
unsent AS (SELECT * FROM listed l WHERE NOT EXISTS (
    SELECT 1 FROM file_ledger f WHERE f.path = l.path AND f.modification_time = l.modification_time
                                  AND f.length = l.length))
SELECT path,
       CASE WHEN EXISTS (SELECT 1 FROM file_ledger f WHERE f.path = u.path) THEN 'changed' ELSE 'new' END
         AS status,
       modification_time, length
FROM unsent u"""

UNROUTED_LANDING_FILES_SQL = r"""
WITH f AS (
  SELECT path, try(decode(content)) AS text,
         CASE WHEN starts_with(path, 'file:/data/landing/') THEN substr(path, 20) ELSE path END AS rel
  FROM landing_files
),
r AS (
  SELECT path, text,
    CASE WHEN ends_with(path, '.csv') THEN 'csv' WHEN ends_with(path, '.json') THEN 'json'
         WHEN ends_with(path, '.txt') THEN 'txt' END AS ext,
    CASE WHEN contains(rel, 'transactions') THEN 'transactions'
         WHEN contains(rel, 'social_posts') THEN 'social_posts'
         WHEN contains(rel, 'ads') THEN 'ads'
         WHEN contains(rel, 'server_logs') THEN 'logs' END AS topic,
    string_split(text, chr(10)) AS pieces,
    try(json(text)) AS j
  FROM f
),
l AS (
  SELECT *, CASE WHEN pieces[len(pieces)] = '' THEN list_slice(pieces, 1, len(pieces) - 1)
                 ELSE pieces END AS lines
  FROM r
),
n AS (
  SELECT *, CASE
      WHEN ext = 'csv' THEN len(list_filter(list_slice(lines, 2, len(lines) + 1),
                                            lambda x: regexp_replace(x, '\r$', '') <> ''))
      WHEN ext = 'json' AND j IS NOT NULL AND json_type(j) = 'ARRAY'
        THEN len(list_filter(CAST(j AS JSON[]), lambda x: json_type(x) = 'OBJECT'))
      ELSE len(lines) END AS records
  FROM l
)
SELECT path, CASE
    WHEN ext IS NULL THEN 'extension'
    WHEN topic IS NULL THEN 'no_route'
    WHEN ext = 'json' AND (j IS NULL OR json_type(j) <> 'ARRAY') THEN 'unparsable'
    WHEN records = 0 THEN 'empty' END AS reason
FROM n
WHERE ext IS NULL OR topic IS NULL OR (ext = 'json' AND (j IS NULL OR json_type(j) <> 'ARRAY'))
   OR records = 0"""

# One message per record of every routed file; values are JSON objects and
# compare as parsed JSON.
INGEST_LANDING_FILES_SQL = r"""
WITH f AS (
  SELECT path, regexp_replace(try(decode(content)), '^' || chr(65279), '') AS text,
         CASE WHEN starts_with(path, 'file:/data/landing/') THEN substr(path, 20) ELSE path END AS rel
  FROM landing_files
),
r AS (
  SELECT path, text,
    CASE WHEN ends_with(path, '.csv') THEN 'csv' WHEN ends_with(path, '.json') THEN 'json'
         WHEN ends_with(path, '.txt') THEN 'txt' END AS ext,
    CASE WHEN contains(rel, 'transactions') THEN 'transactions'
         WHEN contains(rel, 'social_posts') THEN 'social_posts'
         WHEN contains(rel, 'ads') THEN 'ads'
         WHEN contains(rel, 'server_logs') THEN 'logs' END AS topic
  FROM f
),
routed AS (SELECT * FROM r WHERE ext IS NOT NULL AND topic IS NOT NULL),
csv_files AS (
  SELECT path, topic, regexp_extract_all(text, '(?:[^"\r\n]|"(?:[^"]|"")*")+') AS rows_
  FROM routed WHERE ext = 'csv'
),
csv_rows AS (
  SELECT path, topic, rows_[1] AS header, unnest(rows_[2:]) AS line,
         unnest(range(1, len(rows_))) AS record_no
  FROM csv_files WHERE len(rows_) > 1
),
csv_fields AS (
  SELECT path, topic, record_no,
    list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS keys,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS vals
  FROM csv_rows
),
csv_messages AS (
  SELECT topic, path, record_no,
         to_json(map(keys, list_resize(vals, len(keys))))::VARCHAR AS value
  FROM csv_fields
),
json_files AS (
  SELECT path, topic, list_filter(CAST(try(json(text)) AS JSON[]), lambda x: json_type(x) = 'OBJECT') AS items
  FROM routed WHERE ext = 'json' AND json_type(try(json(text))) = 'ARRAY'
),
json_messages AS (
  SELECT topic, path, unnest(range(1, len(items) + 1)) AS record_no, unnest(items)::VARCHAR AS value
  FROM json_files
),
text_files AS (
  SELECT path, topic, string_split(text, chr(10)) AS pieces FROM routed WHERE ext = 'txt'
),
text_lines AS (
  SELECT path, topic,
         CASE WHEN pieces[len(pieces)] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END AS lines
  FROM text_files
),
text_messages AS (
  SELECT topic, path, unnest(range(1, len(lines) + 1)) AS record_no, unnest(lines) AS line
  FROM text_lines
)
SELECT topic, path, record_no::BIGINT AS record_no, value FROM csv_messages
UNION ALL
SELECT topic, path, record_no::BIGINT, value FROM json_messages
UNION ALL
SELECT topic, path, record_no::BIGINT,
       json_object('date', substr(split_part(line, ' ', 1), 2),
                   'content', regexp_replace(line, '^\s+|\s+$', '', 'g'))::VARCHAR AS value
FROM text_messages"""

BACKFILL_MISSING_DAYS_SQL = "WITH ingested AS (" + INGEST_LANDING_FILES_SQL + r"""),
records AS (
  SELECT split_part(json_extract_string(value, '$.date'), ' ', 1) AS day_text FROM ingested
  WHERE topic = 'transactions'
),
new_days AS (
  SELECT TRY_CAST(day_text AS DATE) AS day FROM records
  WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day_text AS DATE) IS NOT NULL
),
existing AS (
  SELECT DISTINCT TRY_CAST("day" AS DATE) AS day FROM raw_transactions
  WHERE regexp_full_match("day", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT day, count(*) AS records FROM new_days WHERE day NOT IN (SELECT day FROM existing WHERE day IS NOT NULL)
GROUP BY day"""
