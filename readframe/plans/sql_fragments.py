"""DuckDB SQL fragments that restate the input parsing, for reference queries.

Each fragment is a list of common table expressions over the raw input
tables (registered as views under their table names). Reference queries in
the job modules are built from these fragments and used by the tests to
check the Spark jobs on real tables.
"""

# Typed alignments: '*' and 0 become NULL, '=' becomes the contig, read
# group from the first RG tag, its sample, library and platform from the
# first @RG header line with that ID.
ALIGNMENTS_CTE = r"""
rg_lines AS (
  SELECT line_no,
    regexp_extract(line, '(^|\t)ID:([^\t]*)', 2) AS id,
    CASE WHEN regexp_matches(line, '(^|\t)SM:') THEN regexp_extract(line, '(^|\t)SM:([^\t]*)', 2) END AS sm,
    CASE WHEN regexp_matches(line, '(^|\t)LB:') THEN regexp_extract(line, '(^|\t)LB:([^\t]*)', 2) END AS lb,
    CASE WHEN regexp_matches(line, '(^|\t)PL:') THEN regexp_extract(line, '(^|\t)PL:([^\t]*)', 2) END AS pl
  FROM sam_header
  WHERE starts_with(line, '@RG' || chr(9)) AND regexp_matches(line, '(^|\t)ID:')
),
rg AS (
  SELECT id AS read_group, sm AS sample, lb AS library, pl AS platform FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS k FROM rg_lines) WHERE k = 1
),
aln AS (
  SELECT r.qname, r.flag, NULLIF(r.rname, '*') AS contig, NULLIF(r.pos, 0) AS pos, r.mapq,
    NULLIF(r.cigar, '*') AS cigar,
    NULLIF(CASE WHEN r.rnext = '=' THEN r.rname ELSE r.rnext END, '*') AS mate_contig,
    NULLIF(r.pnext, 0) AS mate_pos, r.tlen, NULLIF(r.seq, '*') AS seq, NULLIF(r.qual, '*') AS qual,
    r.rgt AS read_group, rg.sample, rg.library, rg.platform
  FROM (
    SELECT *, regexp_extract(list_filter(tags, lambda t: regexp_matches(t, '^RG:[^:]+:'))[1], '^RG:[^:]+:(.*)$', 1) AS rgt
    FROM sam_records) r
  LEFT JOIN rg ON r.rgt = rg.read_group
)"""

# CIGAR well-formedness, written against columns cigar and seq.
BAD_CIGAR_EXPR = r"""(cigar IS NOT NULL AND (
    NOT regexp_full_match(cigar, '([0-9]+[MIDNSHP=X])+')
    OR regexp_matches(cigar, '(^|[MIDNSHP=X])0+[MIDNSHP=X]')
    OR (seq IS NOT NULL AND COALESCE(list_sum(list_transform(regexp_extract_all(cigar, '([0-9]+)[MIS=X]', 1), lambda x: CAST(x AS BIGINT))), 0) <> length(seq))
    OR NOT regexp_full_match(regexp_replace(cigar, '[0-9]+', '', 'g'), 'H?S?[MIDNP=X]*S?H?')
    OR regexp_matches(regexp_replace(regexp_replace(regexp_replace(cigar, '[0-9]+', '', 'g'), '^H?S?', ''), 'S?H?$', ''), '^[DN]|[DN]$')
    OR NOT regexp_matches(regexp_replace(cigar, '[0-9]+', '', 'g'), '[M=X]')
    OR regexp_matches(regexp_replace(cigar, '[0-9]+', '', 'g'), '[IDN][IDN]')))"""

# Per-row CIGAR walk over a CTE named walk_src (needs a unique rid column):
# ops with their genome (g) and read (r) start offsets, then M bases.
WALK_CTE = r"""
toks AS (
  SELECT rid, unnest(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]')) AS tok,
         unnest(range(1, len(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]')) + 1)) AS k
  FROM walk_src
),
ops AS (SELECT rid, k, CAST(regexp_extract(tok, '^([0-9]+)', 1) AS BIGINT) AS n, right(tok, 1) AS op FROM toks),
offs AS (
  SELECT *,
    COALESCE(SUM(CASE WHEN op IN ('M','D','N','=','X') THEN n ELSE 0 END) OVER (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g,
    COALESCE(SUM(CASE WHEN op IN ('M','I','S','=','X') THEN n ELSE 0 END) OVER (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS r
  FROM ops
),
m_offsets AS (SELECT rid, g, r, unnest(range(n)) AS i FROM offs WHERE op IN ('M', '=', 'X')),
m_bases AS (
  SELECT w.*, w.pos + o.g + o.i AS bpos, CAST(o.r + o.i AS INTEGER) AS read_offset,
    substr(w.seq, CAST(o.r + o.i + 1 AS INTEGER), 1) AS base,
    CASE WHEN o.r + o.i < length(w.qual) THEN ascii(substr(w.qual, CAST(o.r + o.i + 1 AS INTEGER), 1)) - 33 END AS q
  FROM m_offsets o JOIN walk_src w USING (rid)
)"""

# Genome positions from FASTA lines: one row per (contig, pos, base), plus
# the contig dictionary.
GENOME_CTE = r"""
fa AS (SELECT line_no, line, starts_with(line, '>') AS hdr FROM fasta_lines),
hdrs AS (
  SELECT line_no AS hline, regexp_extract(line, '^>([^ \t]*)', 1) AS contig,
         CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS contig_rank
  FROM fa WHERE hdr
),
seq_lines AS (
  SELECT s.line_no, upper(regexp_replace(s.line, '\s+$', '')) AS bases,
         (SELECT max(hline) FROM hdrs WHERE hline < s.line_no) AS hline
  FROM fa s WHERE NOT s.hdr
),
placed AS (
  SELECT h.contig, l.line_no, l.bases,
    1 + COALESCE(SUM(length(l.bases)) OVER (PARTITION BY l.hline ORDER BY l.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM seq_lines l JOIN hdrs h ON l.hline = h.hline
),
genome_bases AS (
  SELECT contig, start + i AS pos, substr(bases, CAST(i + 1 AS INTEGER), 1) AS gbase
  FROM (SELECT contig, start, bases, unnest(range(length(bases))) AS i FROM placed)
),
contig_dict AS (
  SELECT h.contig, h.contig_rank, CAST(COALESCE(SUM(length(p.bases)), 0) AS BIGINT) AS length
  FROM hdrs h LEFT JOIN placed p ON p.contig = h.contig GROUP BY h.contig, h.contig_rank
)"""

# Valid FASTQ reads of sheet files, one per (file, record_no).
READS_CTE = r"""
sheet AS (
  SELECT DISTINCT regexp_replace(lane, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS sample,
         regexp_replace(r1_file, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS r1,
         regexp_replace(r2_file, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS r2
  FROM lanes
),
lane_files AS (
  SELECT DISTINCT r1 AS file, sample, 1 AS mate FROM sheet
  UNION SELECT DISTINCT r2 AS file, sample, 2 AS mate FROM sheet
),
recs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file, record_no) AS k FROM fastq_records) WHERE k = 1
),
labelled AS (
  SELECT r.*, f.sample, f.mate,
    CASE WHEN NOT starts_with(r.header, '@') THEN 'header'
         WHEN r.plus IS NULL OR NOT starts_with(r.plus, '+') THEN 'plus'
         WHEN r.qual IS NULL THEN 'no_qual'
         WHEN length(r.qual) <> length(r.seq) THEN 'length' END AS reason
  FROM recs r JOIN lane_files f ON r.file = f.file
),
reads AS (
  SELECT sample, CAST(mate AS INTEGER) AS mate, record_no AS read_index,
    regexp_replace(regexp_extract(header, '^@?([^ \t]*)', 1), '/[12]$', '') AS qname, seq, qual
  FROM labelled WHERE reason IS NULL
)"""
