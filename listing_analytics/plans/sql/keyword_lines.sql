SELECT line_id, value FROM note_lines WHERE contains(lower(value), 'python')
