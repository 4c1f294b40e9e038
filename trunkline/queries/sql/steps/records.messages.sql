SELECT * EXCLUDE (raw_line, texts, ints, floats, times) FROM parsed
