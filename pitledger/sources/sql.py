"""Reading exports, stated a second time in DuckDB SQL. The tests compare the two."""

MARKERS_SQL = """
'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
"""

EXPORT_LINES_SQL = r"""
SELECT file_id, number, line, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c)) AS cells
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM sheet_exports))
"""

EXPORT_HEADERS_SQL = f"""
SELECT file_id, cells AS header FROM ({EXPORT_LINES_SQL}) WHERE number = 4 AND line <> ''
"""

EXPORT_RECORDS_SQL = f"""
SELECT file_id, header, cells,
       list_transform(cells[:len(header)], lambda c: if(c IN ('', {MARKERS_SQL}), NULL, c))
           AS filled
FROM ({EXPORT_LINES_SQL}) JOIN ({EXPORT_HEADERS_SQL}) USING (file_id)
WHERE number > 4
  AND len(list_filter(cells[:len(header)], lambda c: c NOT IN ('', {MARKERS_SQL}))) > 0
"""
