"""Reference SQL for the jobs in ``queries``, written for DuckDB over the same tables.

Each constant states what one job returns, straight from its definition, over views named
``subscriptions``, ``privacy_requests``, ``subscription_lines`` and ``schema_columns``. Tests run
the job on Spark and the SQL on DuckDB and compare the results as multisets.
"""

# The typed view: a key is ASCII [+-]?digits within 64 bits; any other non-NULL key blanks the
# whole row; other columns stay text.
TYPED = """
typed AS (
  SELECT CASE WHEN bad THEN NULL ELSE k END AS IdentifiantClient,
         CASE WHEN bad THEN NULL ELSE Nom END AS Nom,
         CASE WHEN bad THEN NULL ELSE Prenom END AS Prenom,
         CASE WHEN bad THEN NULL ELSE Adresse END AS Adresse,
         CASE WHEN bad THEN NULL ELSE DateDeSouscription END AS DateDeSouscription
  FROM (
    SELECT *, IdentifiantClient IS NOT NULL AND k IS NULL AS bad
    FROM (
      SELECT *, CASE WHEN regexp_full_match(IdentifiantClient, '[+-]?[0-9]+')
                     THEN TRY_CAST(IdentifiantClient AS BIGINT) END AS k
      FROM subscriptions
    )
  )
),
key_counts AS (
  SELECT IdentifiantClient AS k, count(*) AS n FROM typed
  WHERE IdentifiantClient IS NOT NULL GROUP BY 1
),
picked AS (
  SELECT min(k) FILTER (WHERE n = 1) AS unique_id, min(k) FILTER (WHERE n > 1) AS dup_id
  FROM key_counts
)"""

# Requests reduced to one row per request_id: per column the earliest non-NULL logged value.
DEDUPED = """
deduped AS (
  SELECT request_id,
         arg_min(service, received_at) FILTER (WHERE service IS NOT NULL) AS service,
         arg_min(subject_id, received_at) FILTER (WHERE subject_id IS NOT NULL) AS subject_id,
         arg_min(input_path, received_at) FILTER (WHERE input_path IS NOT NULL) AS input_path,
         arg_min(output_path, received_at) FILTER (WHERE output_path IS NOT NULL) AS output_path,
         arg_min(channel, received_at) FILTER (WHERE channel IS NOT NULL) AS channel,
         arg_min(submitted_at, received_at) FILTER (WHERE submitted_at IS NOT NULL) AS submitted_at,
         min(received_at) AS first_received_at,
         count(*) AS deliveries
  FROM privacy_requests GROUP BY request_id
),
judged AS (
  SELECT d.*, coalesce(service IN ('delete', 'hasher'), false) AND subject_id IS NOT NULL AS valid,
         CASE WHEN coalesce(service IN ('delete', 'hasher'), false) AND subject_id IS NOT NULL
              THEN (SELECT count(*) FROM typed t WHERE t.IdentifiantClient = d.subject_id) END AS m
  FROM deduped d
),
outcomes AS (
  SELECT request_id, subject_id, service,
         CASE WHEN NOT valid THEN 'invalid' WHEN m = 0 THEN 'not_found'
              WHEN m = 1 THEN 'applied' ELSE 'not_unique' END AS status,
         m AS match_count
  FROM judged
),
batch_actions AS (
  SELECT subject_id, bool_or(service = 'delete') AS drop_row
  FROM outcomes WHERE status = 'applied' GROUP BY subject_id
),
batch_result AS (
  SELECT t.IdentifiantClient,
         CASE WHEN a.subject_id IS NULL THEN t.Nom ELSE md5(t.Nom) END AS Nom,
         CASE WHEN a.subject_id IS NULL THEN t.Prenom ELSE md5(t.Prenom) END AS Prenom,
         CASE WHEN a.subject_id IS NULL THEN t.Adresse ELSE md5(t.Adresse) END AS Adresse,
         t.DateDeSouscription
  FROM typed t LEFT JOIN batch_actions a ON t.IdentifiantClient = a.subject_id
  WHERE t.IdentifiantClient IS NOT NULL AND NOT coalesce(a.drop_row, false)
)"""

STATUS = ("CASE WHEN {n} = 0 THEN 'not_found' WHEN {n} = 1 THEN 'unique' "
          "ELSE 'not_unique' END")

NULL_MALFORMED_ROWS_SQL = f"WITH {TYPED} SELECT * FROM typed"

SUBJECT_STATUS_SQL = f"""WITH {TYPED},
ids AS (
  SELECT unnest([-1, 0, 2, 7, 9])::BIGINT AS subject_id
  UNION SELECT unique_id FROM picked WHERE unique_id IS NOT NULL
  UNION SELECT dup_id FROM picked WHERE dup_id IS NOT NULL
)
SELECT i.subject_id, coalesce(c.n, 0)::BIGINT AS match_count,
       {STATUS.format(n='coalesce(c.n, 0)')} AS status
FROM ids i LEFT JOIN key_counts c ON c.k = i.subject_id"""

DUPLICATE_SUBJECT_ROWS_SQL = f"""WITH {TYPED}
SELECT t.*, count(*) OVER () AS match_count
FROM typed t, picked p WHERE t.IdentifiantClient = p.dup_id
QUALIFY match_count > 1"""

ERASE_SUBJECT_SQL = f"""WITH {TYPED}
SELECT t.* FROM typed t, picked p
WHERE t.IdentifiantClient IS NOT NULL AND t.IdentifiantClient <> p.unique_id"""

PSEUDONYMIZE_SUBJECT_SQL = f"""WITH {TYPED}
SELECT t.IdentifiantClient,
       CASE WHEN t.IdentifiantClient = p.unique_id THEN md5(t.Nom) ELSE t.Nom END AS Nom,
       CASE WHEN t.IdentifiantClient = p.unique_id THEN md5(t.Prenom) ELSE t.Prenom END AS Prenom,
       CASE WHEN t.IdentifiantClient = p.unique_id THEN md5(t.Adresse) ELSE t.Adresse END AS Adresse,
       t.DateDeSouscription
FROM typed t, picked p WHERE t.IdentifiantClient IS NOT NULL"""

SELECT_SUBJECT_SQL = f"""WITH {TYPED}
SELECT t.* FROM typed t, picked p WHERE t.IdentifiantClient = p.dup_id"""

EXCLUDE_SUBJECT_SQL = f"""WITH {TYPED}
SELECT t.* FROM typed t, picked p WHERE t.IdentifiantClient <> p.dup_id"""

UNION_ALL_SQL = f"""WITH {TYPED}
SELECT t.* FROM typed t, picked p WHERE t.IdentifiantClient = p.dup_id
UNION ALL
SELECT t.* FROM typed t, picked p WHERE t.IdentifiantClient <> p.dup_id"""

COUNT_SUBJECT_SQL = f"""WITH {TYPED}
SELECT count(*) AS match_count FROM typed t, picked p WHERE t.IdentifiantClient = p.dup_id"""

RUN_REQUEST_OUTCOME_SQL = f"""WITH {TYPED}
SELECT p.unique_id AS subject_id, 'hasher' AS service,
       CASE WHEN m = 1 THEN 'applied' WHEN m = 0 THEN 'not_found' ELSE 'not_unique' END AS status,
       m AS match_count, z AS null_key_rows
FROM picked p,
     (SELECT count(*) FILTER (WHERE IdentifiantClient IS NULL) AS z FROM typed) zz,
     (SELECT count(*) AS m FROM typed t, picked q WHERE t.IdentifiantClient = q.unique_id) mm"""

MD5_COLUMNS_SQL = f"""WITH {TYPED}
SELECT IdentifiantClient, md5(Nom) AS Nom, md5(Prenom) AS Prenom, md5(Adresse) AS Adresse,
       DateDeSouscription FROM typed"""

PROJECT_BY_POSITION_SQL = f"""WITH {TYPED}
SELECT IdentifiantClient, Nom, DateDeSouscription FROM typed"""

RENAME_COLUMNS_SQL = f"""WITH {TYPED}
SELECT * FROM typed AS t(customer_id, last_name, first_name, address, subscribed_on)"""

CSV_ROUND_TRIP_SQL = NULL_MALFORMED_ROWS_SQL

MALFORMED_KEY = ("IdentifiantClient IS NOT NULL AND NOT coalesce(regexp_full_match("
                 "IdentifiantClient, '[+-]?[0-9]+') AND TRY_CAST(IdentifiantClient AS BIGINT) "
                 "IS NOT NULL, false)")

NULL_KEY_COUNT_SQL = f"""SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE IdentifiantClient IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE {MALFORMED_KEY}) AS malformed_key_rows
FROM subscriptions"""

MALFORMED_ROW_REPORT_SQL = f"SELECT * FROM subscriptions WHERE {MALFORMED_KEY}"

DUPLICATE_KEY_AUDIT_SQL = f"""WITH {TYPED}
SELECT IdentifiantClient, count(*) AS row_count,
       count(DISTINCT (IdentifiantClient, Nom, Prenom, Adresse, DateDeSouscription)) AS distinct_rows
FROM typed WHERE IdentifiantClient IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

KEY_SPELLING_CONFLICTS_SQL = """WITH v AS (
  SELECT IdentifiantClient AS raw, TRY_CAST(IdentifiantClient AS BIGINT) AS k FROM subscriptions
  WHERE regexp_full_match(IdentifiantClient, '[+-]?[0-9]+')
)
SELECT k AS IdentifiantClient, count(DISTINCT raw) AS spellings, count(*) AS row_count
FROM v WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT raw) > 1"""

INVALID_DATE_ROWS_SQL = f"""WITH {TYPED}
SELECT IdentifiantClient, DateDeSouscription FROM typed
WHERE DateDeSouscription IS NOT NULL
  AND NOT (regexp_full_match(DateDeSouscription, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           AND try_strptime(DateDeSouscription, '%d/%m/%Y') IS NOT NULL)"""

KEY_MULTIPLICITY_HISTOGRAM_SQL = f"""WITH {TYPED}
SELECT n AS rows_per_key, count(*) AS keys FROM key_counts GROUP BY n"""

DEDUPE_REQUEST_DELIVERIES_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT request_id, service, subject_id, input_path, output_path, channel, submitted_at,
       first_received_at, deliveries FROM deduped"""

VALIDATE_REQUESTS_SQL = f"""WITH {TYPED}, {DEDUPED},
r AS (
  SELECT request_id,
    CASE WHEN NOT coalesce(service IN ('delete', 'hasher'), false) THEN 'bad_service'
         WHEN subject_id IS NULL THEN 'missing_subject'
         WHEN input_path IS NULL OR output_path IS NULL THEN 'missing_path'
         WHEN regexp_replace(input_path, '/+$', '') = regexp_replace(output_path, '/+$', '')
              THEN 'same_path'
         WHEN starts_with(regexp_replace(output_path, '/+$', ''),
                          regexp_replace(input_path, '/+$', '') || '/') THEN 'nested_path'
    END AS reason
  FROM deduped
)
SELECT request_id, reason IS NULL AS valid, reason FROM r"""

SUBJECT_STATUS_BATCH_SQL = f"""WITH {TYPED},
s AS (
  SELECT subject_id, count(DISTINCT request_id) AS requests FROM privacy_requests
  WHERE subject_id IS NOT NULL GROUP BY subject_id
)
SELECT s.subject_id, coalesce(c.n, 0)::BIGINT AS match_count,
       {STATUS.format(n='coalesce(c.n, 0)')} AS status, s.requests
FROM s LEFT JOIN key_counts c ON c.k = s.subject_id"""

LATE_DELIVERY_REPORT_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT request_id, submitted_at, first_received_at,
       floor(epoch_us(first_received_at - submitted_at) / 1000000)::BIGINT AS delay_seconds
FROM deduped
WHERE epoch_us(first_received_at - submitted_at) > 86400000000"""

REQUEST_BATCH_OUTCOMES_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT request_id, subject_id, service, status, match_count FROM outcomes"""

APPLY_REQUEST_BATCH_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT * FROM batch_result"""

BATCH_CONFLICT_ROWS_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT o.request_id, o.match_count, t.*
FROM outcomes o JOIN typed t ON t.IdentifiantClient = o.subject_id
WHERE o.status = 'not_unique'"""

ERASURE_EVIDENCE_SQL = f"""WITH {TYPED}, {DEDUPED},
orig AS (
  SELECT t.* FROM typed t WHERE t.IdentifiantClient IN
    (SELECT subject_id FROM outcomes WHERE status = 'applied')
)
SELECT o.request_id, o.subject_id, o.service,
  (SELECT count(*) FROM batch_result r WHERE r.IdentifiantClient = o.subject_id) AS rows_left,
  (SELECT count(*) FROM batch_result r, orig g
    WHERE r.IdentifiantClient = o.subject_id AND g.IdentifiantClient = o.subject_id
      AND (r.Nom = g.Nom OR r.Prenom = g.Prenom OR r.Adresse = g.Adresse)) AS clear_left
FROM outcomes o WHERE o.status = 'applied'"""

ERASURE_RESIDUE_SQL = f"""WITH {TYPED}, {DEDUPED},
orig AS (
  SELECT t.* FROM typed t WHERE t.IdentifiantClient IN
    (SELECT subject_id FROM outcomes WHERE status = 'applied')
    AND coalesce(t.Nom, t.Prenom, t.Adresse) IS NOT NULL
),
raw_keyed AS (
  SELECT s.*, CASE WHEN regexp_full_match(s.IdentifiantClient, '[+-]?[0-9]+')
                   THEN TRY_CAST(s.IdentifiantClient AS BIGINT) END AS k
  FROM subscriptions s
)
SELECT o.request_id, o.subject_id, o.service,
  (SELECT count(*) FROM raw_keyed r, orig g
    WHERE g.IdentifiantClient = o.subject_id AND r.Nom IS NOT DISTINCT FROM g.Nom
      AND r.Prenom IS NOT DISTINCT FROM g.Prenom AND r.Adresse IS NOT DISTINCT FROM g.Adresse AND (r.k IS NULL OR r.k <> o.subject_id)) AS residue_rows
FROM outcomes o WHERE o.status = 'applied'"""

# The replay walks each subject's valid requests in submission order with a recursive query:
# the running row count starts at the subject's typed rows; a request applies when it is 1; a
# delete sets it to 0 and a hasher hashes the current values again.
REPLAY = """
ordered AS (
  SELECT request_id, subject_id, service, valid,
         row_number() OVER (ORDER BY submitted_at, request_id) AS seq
  FROM (SELECT d.*, coalesce(service IN ('delete', 'hasher'), false) AND subject_id IS NOT NULL
                    AS valid FROM deduped d)
),
vreq AS (
  SELECT o.*, row_number() OVER (PARTITION BY subject_id ORDER BY seq) AS turn
  FROM ordered o WHERE valid
),
start AS (
  SELECT s.subject_id, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT subject_id FROM vreq) s
  LEFT JOIN key_counts c ON c.k = s.subject_id
),
walk(subject_id, turn, n, hashes, request_id, seen) AS (
  SELECT subject_id, 0, n, 0, NULL::BIGINT, NULL::BIGINT FROM start
  UNION ALL
  SELECT w.subject_id, w.turn + 1,
         CASE WHEN w.n = 1 AND v.service = 'delete' THEN 0 ELSE w.n END,
         w.hashes + CASE WHEN w.n = 1 AND v.service = 'hasher' THEN 1 ELSE 0 END,
         v.request_id, w.n
  FROM walk w JOIN vreq v ON v.subject_id = w.subject_id AND v.turn = w.turn + 1
),
final AS (
  SELECT subject_id, arg_max(n, turn) AS n, arg_max(hashes, turn) AS hashes FROM walk
  GROUP BY subject_id
),
chain(k, i, Nom, Prenom, Adresse, DateDeSouscription, hashes) AS (
  SELECT t.IdentifiantClient, 0, t.Nom, t.Prenom, t.Adresse, t.DateDeSouscription, f.hashes
  FROM typed t JOIN final f ON f.subject_id = t.IdentifiantClient
  WHERE f.hashes > 0 AND f.n = 1
  UNION ALL
  SELECT k, i + 1, md5(Nom), md5(Prenom), md5(Adresse), DateDeSouscription, hashes
  FROM chain WHERE i < hashes
)"""

REPLAY_REQUEST_LOG_SQL = f"""WITH RECURSIVE {TYPED}, {DEDUPED}, {REPLAY}
SELECT t.* FROM typed t
WHERE t.IdentifiantClient IS NOT NULL
  AND t.IdentifiantClient NOT IN (SELECT subject_id FROM final WHERE hashes > 0 OR n = 0)
UNION ALL
SELECT k, Nom, Prenom, Adresse, DateDeSouscription FROM chain WHERE i = hashes"""

REPLAY_REQUEST_OUTCOMES_SQL = f"""WITH RECURSIVE {TYPED}, {DEDUPED}, {REPLAY}
SELECT o.request_id, o.seq,
       CASE WHEN NOT o.valid THEN 'invalid' WHEN w.seen = 0 THEN 'not_found'
            WHEN w.seen = 1 THEN 'applied' ELSE 'not_unique' END AS status,
       CASE WHEN o.valid THEN w.seen END AS match_count
FROM ordered o LEFT JOIN walk w ON w.request_id = o.request_id"""

FILE_HEADER_REPORT_SQL = """WITH c AS (
  SELECT file_path, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE line END AS text
  FROM subscription_lines
),
h AS (
  SELECT file_path, max(text) FILTER (WHERE line_no = 1) AS header,
         count(*) FILTER (WHERE line_no <> 1) AS data_lines
  FROM c GROUP BY file_path
),
s AS (
  SELECT *, CASE WHEN contains(header, ';') THEN ';' ELSE ',' END AS delimiter FROM h
)
SELECT file_path, delimiter,
       coalesce(list_sort(string_split(header, delimiter)) =
         ['Adresse', 'DateDeSouscription', 'IdentifiantClient', 'Nom', 'Prenom'], false) AS names_match,
       coalesce(string_split(header, delimiter) =
         ['IdentifiantClient', 'Nom', 'Prenom', 'Adresse', 'DateDeSouscription'], false) AS order_match,
       data_lines
FROM s"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "subject_status": SUBJECT_STATUS_SQL,
    "duplicate_subject_rows": DUPLICATE_SUBJECT_ROWS_SQL,
    "erase_subject": ERASE_SUBJECT_SQL,
    "pseudonymize_subject": PSEUDONYMIZE_SUBJECT_SQL,
    "select_subject": SELECT_SUBJECT_SQL,
    "exclude_subject": EXCLUDE_SUBJECT_SQL,
    "union_all": UNION_ALL_SQL,
    "count_subject": COUNT_SUBJECT_SQL,
    "run_request_outcome": RUN_REQUEST_OUTCOME_SQL,
    "null_malformed_rows": NULL_MALFORMED_ROWS_SQL,
    "md5_columns": MD5_COLUMNS_SQL,
    "project_by_position": PROJECT_BY_POSITION_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "null_key_count": NULL_KEY_COUNT_SQL,
    "malformed_row_report": MALFORMED_ROW_REPORT_SQL,
    "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
    "key_spelling_conflicts": KEY_SPELLING_CONFLICTS_SQL,
    "invalid_date_rows": INVALID_DATE_ROWS_SQL,
    "key_multiplicity_histogram": KEY_MULTIPLICITY_HISTOGRAM_SQL,
    "dedupe_request_deliveries": DEDUPE_REQUEST_DELIVERIES_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "subject_status_batch": SUBJECT_STATUS_BATCH_SQL,
    "late_delivery_report": LATE_DELIVERY_REPORT_SQL,
    "request_batch_outcomes": REQUEST_BATCH_OUTCOMES_SQL,
    "apply_request_batch": APPLY_REQUEST_BATCH_SQL,
    "batch_conflict_rows": BATCH_CONFLICT_ROWS_SQL,
    "erasure_evidence": ERASURE_EVIDENCE_SQL,
    "erasure_residue": ERASURE_RESIDUE_SQL,
    "replay_request_log": REPLAY_REQUEST_LOG_SQL,
    "replay_request_outcomes": REPLAY_REQUEST_OUTCOMES_SQL,
    "file_header_report": FILE_HEADER_REPORT_SQL,
}

STREAM_REQUEST_INTAKE_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT request_id, service, subject_id, submitted_at, first_received_at,
       coalesce(service IN ('delete', 'hasher'), false) AND subject_id IS NOT NULL AS valid
FROM deduped"""

DAILY_REQUEST_COUNTS_SQL = f"""WITH {TYPED}, {DEDUPED}
SELECT CAST(submitted_at AS DATE) AS day, service, count(*) AS requests FROM deduped
WHERE coalesce(service IN ('delete', 'hasher'), false) AND subject_id IS NOT NULL
GROUP BY 1, 2"""

REFERENCE_SQL.update({
    "daily_request_counts": DAILY_REQUEST_COUNTS_SQL,
    "stream_request_intake": STREAM_REQUEST_INTAKE_SQL,
    "stream_daily_request_counts": DAILY_REQUEST_COUNTS_SQL,
    # The final table of an in-order replay does not depend on the order of requests.
    "stream_request_apply": REPLAY_REQUEST_LOG_SQL,
})

# Landed files: lines cleaned (final CR, byte-order mark on line 1), quote parity along each
# file, records from the lines between record starts, fields split by delimiter with quoted
# fields unquoted; an empty unquoted field is NULL, and a quote inside an unquoted field is kept.
LANDED = r"""
clean_lines AS (
  SELECT file_path, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM subscription_lines
),
parity AS (
  SELECT *, coalesce(sum((length(text) - length(replace(text, '"', ''))) % 2) OVER (
              PARTITION BY file_path ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS in_quote
  FROM clean_lines
),
starts AS (
  SELECT *, max(CASE WHEN in_quote = 0 AND text <> '' THEN line_no END) OVER (
              PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec_start
  FROM parity WHERE in_quote = 1 OR text <> ''
),
headers AS (
  SELECT file_path, text AS header, CASE WHEN contains(text, ';') THEN ';' ELSE ',' END AS delim
  FROM clean_lines WHERE line_no = 1
),
records AS (
  SELECT s.file_path, s.rec_start AS line_no, string_agg(s.text, chr(10) ORDER BY s.line_no) AS record,
         any_value(h.header) AS header, any_value(h.delim) AS delim
  FROM starts s JOIN headers h USING (file_path)
  WHERE s.rec_start > 1
  GROUP BY s.file_path, s.rec_start
),
split AS (
  SELECT *, list_transform(
           regexp_extract_all(delim || record, '[' || delim || ']("(?:[^"]|"")*"|[^' || delim || ']*)', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                     WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                     ELSE f END) AS fields,
         CASE WHEN delim = ';' THEN string_split(header, ';') ELSE string_split(header, ',') END AS names
  FROM records
),
split_comma AS (
  SELECT *, list_transform(
           regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                     WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                     ELSE f END) AS fields
  FROM records
)"""

COMMA_HEADER = "'IdentifiantClient,Nom,Prenom,Adresse,DateDeSouscription'"
NAMES_MATCH = ("coalesce(list_sort(names) = ['Adresse', 'DateDeSouscription', 'IdentifiantClient', "
               "'Nom', 'Prenom'], false)")
VALID_KEY = "(regexp_full_match({k}, '[+-]?[0-9]+') AND TRY_CAST({k} AS BIGINT) IS NOT NULL)"
BY_NAME = ", ".join(f"fields[list_position(names, '{n}')] AS {n}" for n in
                    ["IdentifiantClient", "Nom", "Prenom", "Adresse", "DateDeSouscription"])
POSITIONAL = ("fields[1] AS IdentifiantClient, fields[2] AS Nom, fields[3] AS Prenom, "
              "fields[4] AS Adresse, fields[5] AS DateDeSouscription")

CSV_SCAN_RAW_SQL = f"""WITH {LANDED}
SELECT {POSITIONAL} FROM split
WHERE ends_with(file_path, '.csv') AND header = {COMMA_HEADER}"""

CSV_SCAN_DIRECTORY_SQL = f"""WITH {LANDED}
SELECT {POSITIONAL} FROM split_comma
WHERE NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')"""

CSV_SCAN_JSON_SCHEMA_SQL = f"""WITH {LANDED},
raw AS ({CSV_SCAN_RAW_SQL.split(f"WITH {LANDED}", 1)[1]}),
subscriptions AS (SELECT * FROM raw),
{TYPED}
SELECT * FROM typed"""

CSV_SCAN_STRUCT_SQL = f"""WITH {LANDED},
raw AS ({CSV_SCAN_RAW_SQL.split(f"WITH {LANDED}", 1)[1]}),
conv AS (
  SELECT *,
    CASE WHEN regexp_full_match(IdentifiantClient, '[+-]?[0-9]+')
         THEN TRY_CAST(IdentifiantClient AS INTEGER) END AS k,
    CASE WHEN regexp_full_match(DateDeSouscription, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN try_strptime(DateDeSouscription, '%d/%m/%Y') END AS d
  FROM raw
),
flagged AS (
  SELECT *, (IdentifiantClient IS NOT NULL AND k IS NULL)
            OR (DateDeSouscription IS NOT NULL AND d IS NULL) AS bad FROM conv
)
SELECT CASE WHEN bad THEN NULL ELSE k END AS IdentifiantClient,
       CASE WHEN bad THEN NULL ELSE Nom END AS Nom,
       CASE WHEN bad THEN NULL ELSE Prenom END AS Prenom,
       CASE WHEN bad THEN NULL ELSE Adresse END AS Adresse,
       CASE WHEN bad THEN NULL ELSE d END AS DateDeSouscription
FROM flagged"""

CSV_SCAN_BY_NAME_SQL = f"""WITH {LANDED},
bound AS (
  SELECT {BY_NAME} FROM split
  WHERE ends_with(file_path, '.csv') AND delim = ';' AND {NAMES_MATCH}
),
conv AS (
  SELECT *, CASE WHEN regexp_full_match(IdentifiantClient, '[+-]?[0-9]+')
                 THEN TRY_CAST(IdentifiantClient AS INTEGER) END AS k
  FROM bound
)
SELECT CASE WHEN bad THEN NULL ELSE k END AS IdentifiantClient,
       CASE WHEN bad THEN NULL ELSE Nom END AS Nom,
       CASE WHEN bad THEN NULL ELSE Prenom END AS Prenom,
       CASE WHEN bad THEN NULL ELSE Adresse END AS Adresse,
       CASE WHEN bad THEN NULL ELSE DateDeSouscription END AS DateDeSouscription
FROM (SELECT *, IdentifiantClient IS NOT NULL AND k IS NULL AS bad FROM conv)"""

LOADABLE = f"""
loadable AS (
  SELECT file_path, line_no, len(fields) AS n_fields, {BY_NAME} FROM split
  WHERE ends_with(file_path, '.csv') AND {NAMES_MATCH}
),
judged_records AS (
  SELECT *, CASE WHEN n_fields <> 5 THEN 'field_count'
                 WHEN IdentifiantClient IS NOT NULL AND IdentifiantClient <> ''
                      AND NOT {VALID_KEY.format(k='IdentifiantClient')} THEN 'bad_key' END AS reason
  FROM loadable
)"""

LANDING_REJECT_REPORT_SQL = f"""WITH {LANDED}, {LOADABLE}
SELECT file_path, line_no, reason FROM judged_records WHERE reason IS NOT NULL"""

INGEST_LANDING_FILES_SQL = f"""WITH {LANDED}, {LOADABLE}
SELECT CASE WHEN IdentifiantClient <> '' THEN TRY_CAST(IdentifiantClient AS BIGINT) END AS IdentifiantClient,
       Nom, Prenom, Adresse, DateDeSouscription, file_path, line_no
FROM judged_records WHERE reason IS NULL"""

REFERENCE_SQL.update({
    "csv_scan_raw": CSV_SCAN_RAW_SQL,
    "csv_scan_directory": CSV_SCAN_DIRECTORY_SQL,
    "csv_scan_json_schema": CSV_SCAN_JSON_SCHEMA_SQL,
    "csv_scan_column_list": CSV_SCAN_JSON_SCHEMA_SQL,
    "csv_scan_struct": CSV_SCAN_STRUCT_SQL,
    "csv_scan_by_name": CSV_SCAN_BY_NAME_SQL,
    "landing_reject_report": LANDING_REJECT_REPORT_SQL,
    "ingest_landing_files": INGEST_LANDING_FILES_SQL,
})

LANDING_INGEST_LINEAGE_SQL = f"""WITH {LANDED}, {LOADABLE}
SELECT file_path, line_no, 1 + length(r.record) - length(replace(r.record, chr(10), '')) AS line_count
FROM judged_records JOIN records r USING (file_path, line_no) WHERE reason IS NULL"""

BATCH_RESULT_DIFF_SQL = f"""WITH {TYPED}, {DEDUPED},
copies AS (
  SELECT IdentifiantClient, Nom, Prenom, Adresse, DateDeSouscription,
         sum(b)::BIGINT AS copies_before, sum(a)::BIGINT AS copies_after
  FROM (SELECT *, 1 AS b, 0 AS a FROM typed UNION ALL SELECT *, 0, 1 FROM batch_result) GROUP BY ALL
),
acted AS (
  SELECT subject_id, bool_or(service = 'delete') AS gone FROM outcomes WHERE status = 'applied' GROUP BY subject_id
)
SELECT c.*, CASE WHEN IdentifiantClient IS NULL THEN 'missing_key' WHEN gone THEN 'delete'
                 WHEN NOT gone THEN 'hasher' ELSE 'unexplained' END AS cause
FROM copies c LEFT JOIN acted ON subject_id = IdentifiantClient WHERE copies_before <> copies_after"""

HASHED_VALUE_EXPOSURE_SQL = f"""WITH {TYPED}, {DEDUPED},
acted AS (
  SELECT subject_id FROM outcomes WHERE status = 'applied' GROUP BY subject_id HAVING NOT bool_or(service = 'delete')
),
clear AS (SELECT * FROM batch_result WHERE IdentifiantClient NOT IN (SELECT subject_id FROM acted))
SELECT IdentifiantClient,
  CASE WHEN Nom IS NOT NULL THEN Nom IN (SELECT md5(Nom) FROM clear WHERE Nom IS NOT NULL) END AS nom_exposed,
  CASE WHEN Prenom IS NOT NULL THEN Prenom IN (SELECT md5(Prenom) FROM clear WHERE Prenom IS NOT NULL) END
    AS prenom_exposed,
  CASE WHEN Adresse IS NOT NULL THEN Adresse IN (SELECT md5(Adresse) FROM clear WHERE Adresse IS NOT NULL) END
    AS adresse_exposed
FROM batch_result WHERE IdentifiantClient IN (SELECT subject_id FROM acted)"""

REFERENCE_SQL.update({
    "landing_ingest_lineage": LANDING_INGEST_LINEAGE_SQL,
    "batch_result_diff": BATCH_RESULT_DIFF_SQL,
    "hashed_value_exposure": HASHED_VALUE_EXPOSURE_SQL,
})

# Valid requests on ids that one row holds, numbered in order, up to the first delete of their subject.
SUBSCRIPTION_HISTORY_SQL = f"""WITH {TYPED}, {DEDUPED},
turns AS (
  SELECT subject_id, submitted_at AS at, service = 'delete' AS gone,
         row_number() OVER w AS turn,
         coalesce(count(*) FILTER (WHERE service = 'delete') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM judged WHERE valid AND m = 1 WINDOW w AS (PARTITION BY subject_id ORDER BY submitted_at, request_id)
),
effects AS (SELECT * FROM turns WHERE earlier = 0),
starts AS (
  SELECT t.*, 0 AS hashed, NULL::TIMESTAMP AS valid_from FROM typed t WHERE IdentifiantClient IS NOT NULL
  UNION ALL
  SELECT t.*, e.turn, e.at FROM typed t JOIN effects e ON e.subject_id = t.IdentifiantClient AND NOT e.gone
),
spans AS (
  SELECT s.*, e.at AS valid_to FROM starts s
  LEFT JOIN effects e ON e.subject_id = s.IdentifiantClient AND e.turn = s.hashed + 1
)
SELECT IdentifiantClient,
       CASE WHEN valid_to IS NULL THEN list_reduce(list_prepend(Nom, range(hashed)::VARCHAR[]), lambda a, b: md5(a)) END AS Nom,
       CASE WHEN valid_to IS NULL THEN list_reduce(list_prepend(Prenom, range(hashed)::VARCHAR[]), lambda a, b: md5(a)) END AS Prenom,
       CASE WHEN valid_to IS NULL THEN list_reduce(list_prepend(Adresse, range(hashed)::VARCHAR[]), lambda a, b: md5(a)) END AS Adresse,
       DateDeSouscription, valid_from, valid_to
FROM spans WHERE valid_from IS NULL OR valid_to IS NULL OR valid_from <> valid_to"""

RELEASE_COARSENING_SQL = f"""WITH {TYPED},
parts AS (
  SELECT IdentifiantClient AS k, Adresse AS address,
         CASE WHEN regexp_full_match(DateDeSouscription, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN try_strptime(DateDeSouscription, '%d/%m/%Y')::DATE END AS day,
         substring(Adresse, length(Adresse) - strpos(reverse(Adresse), ' ,') + 2) AS rest
  FROM typed WHERE IdentifiantClient IS NOT NULL
),
coded AS (
  SELECT *, CASE WHEN contains(address, ', ') AND regexp_matches(rest, '^[0-9]{{5}} ') THEN rest[:5] END AS code FROM parts
),
levels AS (SELECT d, a FROM range(4) x(d), range(4) y(a)),
members AS (
  SELECT DISTINCT d, a, k,
         CASE d WHEN 0 THEN strftime(day, '%Y-%m-%d') WHEN 1 THEN strftime(day, '%Y-%m') WHEN 2 THEN strftime(day, '%Y') END AS dv,
         CASE a WHEN 0 THEN address WHEN 1 THEN code WHEN 2 THEN code[:2] END AS av
  FROM coded, levels
),
sized AS (SELECT *, count(*) OVER (PARTITION BY d, a, dv, av) AS n FROM members),
judged AS (
  SELECT d, a, min(n) AS smallest_group, count(DISTINCT k) FILTER (WHERE n < 5) AS at_risk
  FROM levels LEFT JOIN sized USING (d, a) GROUP BY d, a
)
SELECT d::INT AS date_level, a::INT AS address_level, smallest_group, at_risk, at_risk = 0 AS safe,
       at_risk = 0 AND NOT EXISTS (SELECT 1 FROM judged o WHERE o.at_risk = 0 AND o.d <= j.d AND o.a <= j.a
                                   AND (o.d, o.a) <> (j.d, j.a)) AS finest
FROM judged j"""

REWRITE_AFFECTED_FILES_SQL = f"""WITH {TYPED}, {DEDUPED}, {LANDED}, {LOADABLE},
enforced AS (
  SELECT subject_id, bool_or(service = 'delete') AS gone FROM outcomes
  WHERE status IN ('applied', 'not_found') GROUP BY subject_id
),
loaded AS (
  SELECT r.file_path, e.gone, coalesce(r.Nom, r.Prenom, r.Adresse) IS NOT NULL AS named
  FROM judged_records r
  LEFT JOIN enforced e ON r.IdentifiantClient <> '' AND TRY_CAST(r.IdentifiantClient AS BIGINT) = e.subject_id
  WHERE r.reason IS NULL
)
SELECT file_path, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS erased_rows,
       count(*) FILTER (WHERE NOT gone AND named) AS hashed_rows, coalesce(bool_or(gone OR named AND gone IS NOT NULL), false) AS rewritten
FROM loaded GROUP BY file_path"""

SUBJECT_ACCESS_EXPORT_SQL = f"""WITH {TYPED}, {DEDUPED}, {LANDED}, {LOADABLE},
subjects AS (SELECT DISTINCT subject_id FROM outcomes WHERE status IN ('applied', 'not_found'))
SELECT subject_id, 'table' AS source, NULL AS file_path, NULL AS line_no, Nom, Prenom, Adresse, DateDeSouscription
FROM typed JOIN subjects ON subject_id = IdentifiantClient
UNION ALL
SELECT subject_id, 'landing', file_path, line_no, Nom, Prenom, Adresse, DateDeSouscription
FROM judged_records JOIN subjects ON subject_id = TRY_CAST(IdentifiantClient AS BIGINT)
WHERE reason IS NULL AND IdentifiantClient <> ''"""

REFERENCE_SQL.update({
    "subject_access_export": SUBJECT_ACCESS_EXPORT_SQL,
    "rewrite_affected_files": REWRITE_AFFECTED_FILES_SQL,
    "subscription_history": SUBSCRIPTION_HISTORY_SQL,
    "release_coarsening": RELEASE_COARSENING_SQL,
})
