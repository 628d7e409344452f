-- Each entry's file under limit_urls {limit_urls} and limit_bytes {limit_bytes}, cut as a
-- serial writer cuts: a file starting at i is followed by one starting at
-- min(i + L, first j > i with 100 + bytes of entries i..j-1 >= B).
WITH RECURSIVE r AS ({rendered_entries}),
p AS (
  SELECT section, section_no, pos, entry_bytes,
         coalesce(sum(entry_bytes) OVER (PARTITION BY section_no ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pre
  FROM r
),
n AS (SELECT section_no, count(*) AS n FROM p GROUP BY ALL),
starts(section_no, s, file_no) AS (
  SELECT section_no, CAST(0 AS BIGINT), 1 FROM n
  UNION ALL
  SELECT st.section_no,
         least(st.s + {limit_urls},
               (SELECT coalesce(min(b.pos), 9223372036854775807) FROM p b, p a
                WHERE b.section_no = st.section_no AND a.section_no = st.section_no
                  AND a.pos = st.s AND b.pos > st.s AND 100 + b.pre - a.pre >= {limit_bytes})),
         st.file_no + 1
  FROM starts st JOIN n USING (section_no)
  WHERE st.s < n.n
),
bounds AS (
  SELECT st.section_no, st.s, st.file_no,
         lead(st.s) OVER (PARTITION BY st.section_no ORDER BY st.s) AS e
  FROM starts st JOIN n USING (section_no) WHERE st.s < n.n
),
placed AS (
  SELECT p.section, p.section_no, p.pos, b.file_no, p.entry_bytes,
         100 + p.pre - (SELECT a.pre FROM p a WHERE a.section_no = p.section_no AND a.pos = b.s) AS bytes_before
  FROM p JOIN bounds b ON p.section_no = b.section_no AND p.pos >= b.s AND (b.e IS NULL OR p.pos < b.e)
)
SELECT * FROM placed
