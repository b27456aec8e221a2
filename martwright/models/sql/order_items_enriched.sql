-- uses: line_header_pairs
SELECT * EXCLUDE (complete_at) FROM line_header_pairs
