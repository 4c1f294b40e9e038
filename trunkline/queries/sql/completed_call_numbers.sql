-- uses: records.files, calls
SELECT cdr_seq, call_status, orig_number, term_number, call_class FROM calls
