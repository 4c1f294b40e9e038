-- uses: records.files, calls
SELECT cdr_seq, i_pdd, e_pdd FROM calls
