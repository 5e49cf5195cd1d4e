-- The last exported record of each id.
SELECT * EXCLUDE (dump_file, line_no), dump_file
FROM {exported_log_lines}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_file DESC, line_no DESC) = 1
