SELECT source, dump_file, line_no, reason FROM {dump_fields} WHERE reason IS NOT NULL
