"""Reference SQL for ingesting uploaded rating files."""

_UNQUOTE = "list_transform(string_split({t}, ','), lambda f: regexp_replace(trim(f), '^\"(.*)\"$', '\\1'))"

_PARSED = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text, uploaded_at FROM rating_csv_lines
), hdr AS (
  SELECT file_name, {_UNQUOTE.format(t="regexp_replace(text, '^' || chr(65279), '')")} AS cols FROM lines WHERE line_no = 1
), hdr2 AS (
  SELECT file_name, cols,
         len(list_filter(cols, lambda c: c = 'movieId')) = 1 AND len(list_filter(cols, lambda c: c = 'rating')) = 1
           AND len(list_filter(cols, lambda c: c = 'userId')) = 1 AS header_ok,
         list_position(cols, 'userId') AS up, list_position(cols, 'movieId') AS ip,
         list_position(cols, 'rating') AS rp
  FROM hdr
), data AS (
  SELECT l.file_name, l.line_no, l.text, l.uploaded_at, h.header_ok, h.up, h.ip, h.rp,
         {_UNQUOTE.format(t="l.text")} AS f
  FROM lines l LEFT JOIN hdr2 h USING (file_name) WHERE l.line_no > 1
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[up], '-?[0-9]+') THEN TRY_CAST(f[up] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[ip], '-?[0-9]+') THEN TRY_CAST(f[ip] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[rp], '-?[0-9]+') THEN TRY_CAST(f[rp] AS BIGINT) END AS stars
  FROM data
), accepted AS (
  SELECT file_name, line_no, user_id, item_id, CAST(stars AS DOUBLE) AS rating, uploaded_at FROM parsed
  WHERE header_ok AND text <> '' AND NOT starts_with(text, '#') AND len(f) = 3
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND stars BETWEEN 1 AND 5
)"""

INGEST_RATING_FILES_SQL = _PARSED + "\nSELECT * FROM accepted"

RATING_FILE_SUMMARY_SQL = (
    _PARSED
    + """
, files AS (
  SELECT file_name, min(uploaded_at) AS uploaded_at, count(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM rating_csv_lines GROUP BY file_name
)
SELECT files.file_name, files.uploaded_at, array_to_string(hdr2.cols, ',') AS columns,
       coalesce(hdr2.header_ok, false) AS header_ok, files.data_lines,
       coalesce(a.n, 0) AS accepted, files.data_lines - coalesce(a.n, 0) AS rejected
FROM files LEFT JOIN hdr2 USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM accepted GROUP BY file_name) a USING (file_name)"""
)

REFERENCE_SQL = {
    "ingest_rating_files": INGEST_RATING_FILES_SQL,
    "rating_file_summary": RATING_FILE_SUMMARY_SQL,
}
