-- uses: _parsed_lines
SELECT line_id, source_file, line_no, line_text AS corrupt_record FROM _parsed_lines WHERE malformed
