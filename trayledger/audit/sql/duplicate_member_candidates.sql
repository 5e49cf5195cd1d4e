-- DuckDB's levenshtein counts bytes, so the edits are spelt out on code points.
WITH m AS (
    SELECT userid, ophone AS account, lower(name || ' ' || lastname) AS text,
           [text[:i] || text[i + 2:] FOR i IN range(length(text))] AS cuts
    FROM members
    WHERE name <> '' AND lastname <> '' AND ophone <> ''
)
SELECT a.userid AS userid_a, b.userid AS userid_b, account, (a.text <> b.text)::INTEGER AS distance
FROM m a JOIN m b USING (account)
WHERE a.userid < b.userid
  AND (list_contains(a.cuts, b.text) OR list_contains(b.cuts, a.text)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)]))
