-- uses: batch_lines
-- Batch records, with `cell` mapping each header name to the record's text or to null.
SELECT r.file_name, r.modified_at, r.line, r.cells, h.line AS header_line, h.cells AS header,
       map_from_entries(list_transform(
           list_distinct(h.cells),
           lambda name: {k: name, v: nullif(r.cells[list_position(h.cells, name)], '')})) AS cell
FROM batch_lines r JOIN batch_lines h ON h.file_name = r.file_name AND h.line_no = 1
WHERE r.line_no > 1
