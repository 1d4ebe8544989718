"""Reference SQL (DuckDB dialect) stating what the scoring and report queries return.

Each constant is a complete query over the input tables registered as views
under their own names (students, marks, exam_centres, exam_districts,
mark_entries).  Tests run them next to the Spark jobs and compare results; the
SQL is written straight from the rules, with plain window functions, so it is
an independent statement of the semantics rather than a copy of the plan.
"""

from __future__ import annotations

from cohortrank.rules import DEFAULT_RULES, Rules


def _q(v):
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(float(v))
    return "'" + str(v).replace("'", "''") + "'"


def _values(rows):
    return ", ".join("(" + ", ".join(_q(v) for v in r) + ")" for r in rows)


def scoring_ctes(rules: Rules = DEFAULT_RULES, marks: str = "marks") -> str:
    """CTEs shared by the queries: usable marks, candidates, cohorts, z-scores, final results."""
    cohort_map = [(st.name, subj, i + 1) for st in rules.streams for i, subj in enumerate(st.slots) if subj]
    subjects = [(s.name, s.label, *s.minimums) for s in rules.subjects]
    streams = [(st.name, *st.slots, st.ranked) for st in rules.streams if st.final]
    parts = ", ".join(f"u.subject{s}_part{p}" for s in (1, 2, 3) for p in (1, 2))
    times = ", ".join(f"u.sub{s}_p{p}_datetime" for s in (1, 2, 3) for p in (1, 2))

    def slot_case(template):
        return ("CASE m.slot " + " ".join(f"WHEN {n} THEN c.{template.format(n=n)}" for n in (1, 2, 3))
                + " END")

    return f"""
WITH mk_rows AS (SELECT DISTINCT * FROM {marks}),
mk_keys AS (SELECT index_no, count(*) AS versions FROM mk_rows GROUP BY index_no),
usable AS (SELECT r.* FROM mk_rows r JOIN mk_keys k ON k.index_no = r.index_no WHERE k.versions = 1),
cand AS (
  SELECT s.*,
         CASE WHEN k.versions IS NULL THEN NULL WHEN k.versions > 1 THEN 'conflict' ELSE 'usable' END
           AS marks_status,
         {parts}, {times}
  FROM students s
  LEFT JOIN mk_keys k ON k.index_no = s.index_no
  LEFT JOIN usable u ON u.index_no = s.index_no),
cohort_map(stream, subject, slot) AS (VALUES {_values(cohort_map)}),
subjects(subject, label, min_a, min_b, min_c, min_s, min_w) AS (VALUES {_values(subjects)}),
cohorts0 AS (
  SELECT c.*, m.subject, CAST(m.slot AS INTEGER) AS slot,
         {slot_case('subject{n}_part1')} AS part1,
         {slot_case('subject{n}_part2')} AS part2,
         {slot_case('sub{n}_p1_datetime')} AS entered1,
         {slot_case('sub{n}_p2_datetime')} AS entered2
  FROM cand c JOIN cohort_map m ON c.subject_group_id = m.stream),
cohorts AS (
  SELECT *, CASE WHEN part1 IS NULL AND part2 IS NULL THEN NULL
                 ELSE (coalesce(part1, 0) + coalesce(part2, 0)) / 2 END AS total
  FROM cohorts0),
stats0 AS (
  SELECT sj.subject, count(t.total) AS n, sum(t.total) / count(t.total) AS mean,
         sum(t.total * t.total) / count(t.total) AS m2
  FROM subjects sj LEFT JOIN cohorts t ON t.subject = sj.subject GROUP BY sj.subject),
stats AS (
  SELECT subject, n, CASE WHEN n > 0 THEN mean END AS mean,
         CASE WHEN n > 0 THEN sqrt(greatest(m2 - mean * mean, 0)) END AS sd
  FROM stats0),
zs AS (
  SELECT t.*,
         CASE WHEN st.sd IS NOT NULL AND st.sd <> 0 THEN (t.total - st.mean) / st.sd END AS zscore,
         CASE WHEN t.total >= sj.min_a THEN 'A' WHEN t.total >= sj.min_b THEN 'B'
              WHEN t.total >= sj.min_c THEN 'C' WHEN t.total >= sj.min_s THEN 'S'
              WHEN t.total >= sj.min_w THEN 'W' ELSE 'AB' END AS grade
  FROM cohorts t JOIN stats st ON st.subject = t.subject JOIN subjects sj ON sj.subject = t.subject),
streams(stream, s1, s2, s3, ranked) AS (VALUES {_values(streams)}),
comp0 AS (
  SELECT c.index_no, c.name, c.medium, c.school, c.centre_id, c.district_id_ranking, c.district_ranking,
         c.subject_group_id AS stream, st.ranked,
         st.s1, st.s2, st.s3,
         l1.label AS subject1, z1.grade AS subject1_result, z1.zscore AS z1, z1.total AS t1,
         l2.label AS subject2, z2.grade AS subject2_result, z2.zscore AS z2, z2.total AS t2,
         l3.label AS subject3, z3.grade AS subject3_result, z3.zscore AS z3, z3.total AS t3
  FROM cand c JOIN streams st ON c.subject_group_id = st.stream
  LEFT JOIN zs z1 ON z1.index_no = c.index_no AND z1.subject = st.s1
  LEFT JOIN zs z2 ON z2.index_no = c.index_no AND z2.subject = st.s2
  LEFT JOIN zs z3 ON z3.index_no = c.index_no AND z3.subject = st.s3
  LEFT JOIN subjects l1 ON l1.subject = st.s1
  LEFT JOIN subjects l2 ON l2.subject = st.s2
  LEFT JOIN subjects l3 ON l3.subject = st.s3),
comp AS (
  SELECT *,
         ((CASE WHEN s1 IS NULL THEN 0.0 ELSE z1 END + CASE WHEN s2 IS NULL THEN 0.0 ELSE z2 END)
          + CASE WHEN s3 IS NULL THEN 0.0 ELSE z3 END)
         / (CAST(s1 IS NOT NULL AS INTEGER) + CAST(s2 IS NOT NULL AS INTEGER) + CAST(s3 IS NOT NULL AS INTEGER))
           AS zscore
  FROM comp0),
rk AS (
  SELECT index_no,
         CAST(rank() OVER (PARTITION BY stream ORDER BY zscore DESC) AS INTEGER) AS island_rank,
         CAST(rank() OVER (PARTITION BY stream, district_id_ranking ORDER BY zscore DESC) AS INTEGER)
           AS district_rank
  FROM comp WHERE ranked AND zscore IS NOT NULL),
final AS (SELECT comp.*, rk.island_rank, rk.district_rank FROM comp LEFT JOIN rk ON rk.index_no = comp.index_no),
report_districts AS (
  SELECT DISTINCT district FROM exam_districts WHERE telephone IS NOT NULL AND telephone <> 'NO')
"""


CTES = scoring_ctes()

FINAL_COLS = ("index_no, stream, zscore, subject1, subject1_result, subject2, subject2_result, "
              "subject3, subject3_result")

COMPLETE_ROSTER_SQL = """
WITH mk_rows AS (SELECT DISTINCT * FROM marks),
mk_keys AS (SELECT index_no, count(*) AS versions FROM mk_rows GROUP BY index_no),
keys AS (SELECT index_no FROM students UNION SELECT index_no FROM marks)
SELECT k.index_no,
       k.index_no IN (SELECT index_no FROM students) AS registered,
       coalesce(v.versions = 1, FALSE) AS has_marks,
       coalesce(v.versions > 1, FALSE) AS conflicting,
       u.subject1_part1, u.subject1_part2, u.subject2_part1, u.subject2_part2,
       u.subject3_part1, u.subject3_part2
FROM keys k
LEFT JOIN mk_keys v ON v.index_no = k.index_no
LEFT JOIN (SELECT r.* FROM mk_rows r JOIN mk_keys q ON q.index_no = r.index_no WHERE q.versions = 1) u
  ON u.index_no = k.index_no
"""

_TOTAL = "CASE WHEN subject{n}_part1 IS NULL AND subject{n}_part2 IS NULL THEN NULL " \
         "ELSE (coalesce(subject{n}_part1, 0) + coalesce(subject{n}_part2, 0)) / 2 END"

SUBJECT_TOTALS_SQL = f"""
SELECT index_no, {', '.join(_TOTAL.format(n=n) + f' AS total{n}' for n in (1, 2, 3))}
FROM ({COMPLETE_ROSTER_SQL}) r
"""

SUBJECT_TOTALS_INTEGER_SQL = f"""
SELECT index_no, {', '.join('CAST(trunc(' + _TOTAL.format(n=n) + f') AS BIGINT) AS total{n}' for n in (1, 2, 3))}
FROM ({COMPLETE_ROSTER_SQL}) r
"""

SUBJECT_COHORTS_SQL = CTES + "SELECT index_no, subject, slot, part1, part2, total FROM cohorts"

SUBJECT_STATS_SQL = CTES + "SELECT subject, n, mean, sd FROM stats"

SUBJECT_ZSCORES_SQL = CTES + "SELECT index_no, subject, total, zscore, grade FROM zs"

GRADE_BY_MARKS_SQL = CTES + "SELECT index_no, subject, total, grade FROM zs"

GRADE_BY_PERCENTILE_SQL = CTES + """,
tiles AS (
  SELECT index_no, subject,
         CAST(ntile(100) OVER (PARTITION BY subject ORDER BY total DESC, index_no) AS INTEGER) AS tile
  FROM cohorts WHERE total IS NOT NULL)
SELECT c.index_no, c.subject, c.total, t.tile,
       CASE WHEN t.tile IS NULL THEN 'AB' WHEN t.tile <= 5 THEN 'A' WHEN t.tile <= 15 THEN 'B'
            WHEN t.tile <= 37 THEN 'C' WHEN t.tile <= 69 THEN 'S' ELSE 'W' END AS grade
FROM cohorts c LEFT JOIN tiles t ON t.index_no = c.index_no AND t.subject = c.subject
"""

STREAM_ZSCORES_SQL = CTES + f"SELECT {FINAL_COLS} FROM comp"

ISLAND_RANK_SQL = CTES + "SELECT index_no, stream, zscore, island_rank FROM final WHERE ranked"

DISTRICT_RANK_SQL = CTES + \
    "SELECT index_no, stream, district_id_ranking, zscore, district_rank FROM final WHERE ranked"

FINAL_RESULTS_SQL = CTES + f"SELECT {FINAL_COLS}, island_rank, district_rank FROM final"

TOP_ISLAND_SQL = CTES + """
SELECT name, index_no, stream, subject1, subject1_result, subject2, subject2_result,
       subject3, subject3_result, island_rank, district_ranking AS district
FROM final WHERE stream IN ('MATHS', 'BIO', 'ICT (MATHS)') AND island_rank <= 20
"""

TOP_DISTRICT_SQL = CTES + """
SELECT index_no, name, medium, stream, district_rank, island_rank
FROM final WHERE stream IN ('MATHS', 'BIO') AND district_id_ranking = 5 AND district_rank <= 25
"""

PART_MARK_SHEETS_SQL = CTES + """
SELECT subject, 'part1' AS part, name, subject_group_id AS stream, index_no, part1 AS mark
FROM cohorts WHERE part1 BETWEEN 0 AND 100
UNION ALL
SELECT subject, 'part2' AS part, name, subject_group_id AS stream, index_no, part2 AS mark
FROM cohorts WHERE part2 BETWEEN 0 AND 100
"""

CENTRE_MARKS_SQL = CTES + """,
parts AS (
  SELECT subject, 'part1' AS part, centre_id, index_no, name, part1 AS mark, entered1 AS entered_on
  FROM cohorts WHERE marks_status = 'usable'
  UNION ALL
  SELECT subject, 'part2' AS part, centre_id, index_no, name, part2 AS mark, entered2 AS entered_on
  FROM cohorts WHERE marks_status = 'usable')
SELECT DISTINCT p.subject, p.part, p.centre_id, p.index_no, p.name, p.mark, ec.centre_name, d.district,
       p.entered_on
FROM parts p
JOIN exam_centres ec ON ec.centre_id = p.centre_id
JOIN (SELECT DISTINCT district_id, district FROM exam_districts) d ON d.district_id = ec.district_id
WHERE p.centre_id BETWEEN 1 AND 69
"""

MARKS_SHEET_SQL = CTES + \
    "SELECT subject, name, index_no, part1, part2, total FROM cohorts WHERE total IS NOT NULL"

RANKED_MARKS_SHEET_SQL = CTES + """
SELECT c.name, c.index_no, c.part1, c.part2, c.total, f.district_rank, f.island_rank
FROM cohorts c JOIN final f ON f.index_no = c.index_no
WHERE c.subject = 'maths' AND c.total IS NOT NULL
"""

_GRADE_COUNTS = """
       count(*) FILTER (WHERE grade = 'A') AS a, count(*) FILTER (WHERE grade = 'B') AS b,
       count(*) FILTER (WHERE grade = 'C') AS c, count(*) FILTER (WHERE grade = 'S') AS s,
       count(*) FILTER (WHERE grade = 'W') AS w, count(*) FILTER (WHERE grade <> 'AB') AS total,
       count(*) FILTER (WHERE grade <> 'AB' AND medium = 'english') AS english,
       count(*) FILTER (WHERE grade <> 'AB' AND medium = 'tamil') AS tamil"""

GRADE_SUMMARY_SQL = CTES + f""",
per AS (SELECT subject, district_ranking AS district, {_GRADE_COUNTS} FROM zs GROUP BY ALL),
tot AS (SELECT subject, {_GRADE_COUNTS} FROM zs GROUP BY subject)
SELECT sj.subject, rd.district,
       coalesce(per.a, 0) AS a, coalesce(per.b, 0) AS b, coalesce(per.c, 0) AS c, coalesce(per.s, 0) AS s,
       coalesce(per.w, 0) AS w, coalesce(per.total, 0) AS total, coalesce(per.english, 0) AS english,
       coalesce(per.tamil, 0) AS tamil
FROM subjects sj CROSS JOIN report_districts rd
LEFT JOIN per ON per.subject = sj.subject AND per.district = rd.district
UNION ALL
SELECT sj.subject, '_Grand_Total' AS district, coalesce(a, 0), coalesce(b, 0), coalesce(c, 0),
       coalesce(s, 0), coalesce(w, 0), coalesce(total, 0), coalesce(english, 0), coalesce(tamil, 0)
FROM subjects sj LEFT JOIN tot ON tot.subject = sj.subject
"""

DISTRICT_RESULTS_SQL = CTES + """
SELECT stream, district_ranking AS district, name, index_no, subject1, subject1_result, subject2,
       subject2_result, subject3, subject3_result, island_rank, district_rank
FROM final
WHERE stream IN ('MATHS', 'BIO', 'ICT (MATHS)')
  AND district_ranking IN (SELECT district FROM report_districts)
"""

STUDENT_ROSTER_SQL = CTES + """
SELECT s.index_no, s.name, s.school, s.email, s.district_ranking, s.subject_group_id AS stream, s.telephone
FROM students s
WHERE s.subject_group_id IN (SELECT stream FROM streams)
  AND s.district_ranking IN (SELECT district FROM report_districts)
"""

CENTRE_SLUGS_SQL = r"""
WITH c AS (
  SELECT centre_id, centre_name, district_id,
         translate(lower(regexp_replace(centre_name, '^\s+|\s+$', '', 'g')), ' /,', '___') AS slug
  FROM exam_centres),
d AS (SELECT district_id, min(district) AS district FROM exam_districts GROUP BY district_id)
SELECT c.centre_id, c.centre_name, lower(d.district) AS district, c.slug,
       EXISTS (SELECT 1 FROM c c2 WHERE c2.district_id = c.district_id AND c2.slug = c.slug
               AND c2.centre_id <> c.centre_id) AS shared
FROM c LEFT JOIN d ON d.district_id = c.district_id
"""

NEXT_GRADE_STAKES_SQL = CTES + """,
below AS (
  SELECT z.index_no, z.subject, z.slot, z.total, z.grade, f.stream, f.island_rank, f.s1, f.s2, f.s3, f.z1, f.z2, f.z3, st.mean, st.sd,
         CASE z.grade WHEN 'AB' THEN 'W' WHEN 'W' THEN 'S' WHEN 'S' THEN 'C' WHEN 'C' THEN 'B' ELSE 'A' END AS next_grade,
         CASE z.grade WHEN 'AB' THEN min_w WHEN 'W' THEN min_s WHEN 'S' THEN min_c WHEN 'C' THEN min_b ELSE min_a END AS minimum
  FROM zs z JOIN subjects sj ON sj.subject = z.subject JOIN stats st ON st.subject = z.subject LEFT JOIN final f ON f.index_no = z.index_no
  WHERE z.total IS NOT NULL AND z.grade <> 'A'),
supposed AS (
  SELECT *, ((CASE WHEN s1 IS NULL THEN 0.0 WHEN slot = 1 THEN (minimum - mean) / sd ELSE z1 END
              + CASE WHEN s2 IS NULL THEN 0.0 WHEN slot = 2 THEN (minimum - mean) / sd ELSE z2 END)
             + CASE WHEN s3 IS NULL THEN 0.0 WHEN slot = 3 THEN (minimum - mean) / sd ELSE z3 END)
            / (CAST(s1 IS NOT NULL AS INTEGER) + CAST(s2 IS NOT NULL AS INTEGER) + CAST(s3 IS NOT NULL AS INTEGER)) AS score
  FROM below),
asked AS (SELECT DISTINCT stream, score FROM supposed WHERE island_rank IS NOT NULL),
places AS (
  SELECT a.stream, a.score, 1 + count(f.index_no) AS place
  FROM asked a LEFT JOIN final f ON f.stream = a.stream AND f.zscore > a.score GROUP BY a.stream, a.score)
SELECT s.index_no, s.subject, s.total, s.grade, s.next_grade, s.minimum - s.total AS missing, s.island_rank, CAST(p.place AS INTEGER) AS next_rank
FROM supposed s LEFT JOIN places p ON s.island_rank IS NOT NULL AND p.stream = s.stream AND p.score = s.score
"""


def _recovered_sql() -> str:
    def plain(name):
        return f"lower(regexp_replace({name}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"

    streams = ", ".join(f"({_q(s.name)})" for s in DEFAULT_RULES.streams)
    rest = CTES.strip()[len("WITH"):].replace("FROM students s", "FROM repaired s")
    return f"""
WITH known_streams(name) AS (VALUES {streams}),
repaired AS (
  SELECT t.* REPLACE (
    CASE WHEN t.subject_group_id IN (SELECT name FROM known_streams) THEN t.subject_group_id
         ELSE coalesce((SELECT min(name) FROM known_streams k WHERE {plain('k.name')} = {plain('t.subject_group_id')}), t.subject_group_id)
    END AS subject_group_id,
    CASE WHEN t.district_ranking IN (SELECT district FROM exam_districts) THEN t.district_ranking
         ELSE coalesce((SELECT min(district) FROM exam_districts d WHERE {plain('d.district')} = {plain('t.district_ranking')}), t.district_ranking)
    END AS district_ranking)
  FROM students t),
{rest}
SELECT f.index_no, o.subject_group_id AS stored_stream, f.stream, o.district_ranking AS stored_district, f.district_ranking AS district, f.zscore,
       subject1, subject1_result, subject2, subject2_result, subject3, subject3_result, island_rank, district_rank
FROM final f JOIN students o ON o.index_no = f.index_no
WHERE f.stream IS DISTINCT FROM o.subject_group_id OR f.district_ranking IS DISTINCT FROM o.district_ranking
"""


RECOVERED_CANDIDATES_SQL = _recovered_sql()

RESULT_SLIPS_SQL = CTES + """
SELECT s.index_no, s.name, s.subject_group_id AS stream, f.index_no IS NOT NULL AS has_result,
       f.subject1, CASE WHEN f.s1 IS NOT NULL THEN f.t1 END AS subject1_total, f.subject1_result,
       f.subject2, CASE WHEN f.s2 IS NOT NULL THEN f.t2 END AS subject2_total, f.subject2_result,
       f.subject3, CASE WHEN f.s3 IS NOT NULL THEN f.t3 END AS subject3_total, f.subject3_result,
       f.zscore, f.island_rank, f.district_rank
FROM students s LEFT JOIN final f ON f.index_no = s.index_no
"""

DISTRICT_TOPPERS_SQL = CTES + """
SELECT index_no, stream, district_id_ranking, name, zscore, island_rank FROM final
WHERE ranked AND district_rank = 1
"""

STREAM_COUNTS_SQL = CTES + """
SELECT c.district_id_ranking, c.subject_group_id AS stream, count(*) AS registered,
       count(*) FILTER (WHERE c.marks_status = 'usable') AS with_marks,
       count(f.zscore) AS with_zscore, count(f.island_rank) AS ranked
FROM cand c LEFT JOIN final f ON f.index_no = c.index_no
GROUP BY ALL
"""

GRADE_COMBINATIONS_SQL = CTES + """
SELECT stream, concat_ws('-', subject1_result, subject2_result, subject3_result) AS combination,
       count(*) AS students
FROM final GROUP BY ALL
"""

GRADE_SUMMARY_BY_MEDIUM_SQL = CTES + """
SELECT subject, medium,
       count(*) FILTER (WHERE grade = 'A') AS a, count(*) FILTER (WHERE grade = 'B') AS b,
       count(*) FILTER (WHERE grade = 'C') AS c, count(*) FILTER (WHERE grade = 'S') AS s,
       count(*) FILTER (WHERE grade = 'W') AS w, count(*) FILTER (WHERE grade = 'AB') AS ab,
       count(*) FILTER (WHERE grade <> 'AB') AS total
FROM zs GROUP BY ALL
"""

STREAM_SUBJECT_STATS_SQL = CTES + """,
m AS (
  SELECT subject, subject_group_id AS stream, count(total) AS n, count(*) - count(total) AS absent,
         sum(total) / count(total) AS mean, sum(total * total) / count(total) AS m2
  FROM cohorts GROUP BY ALL)
SELECT subject, stream, n, absent, CASE WHEN n > 0 THEN mean END AS mean,
       CASE WHEN n > 0 THEN sqrt(greatest(m2 - mean * mean, 0)) END AS sd
FROM m
"""

DISTRICT_SUBJECT_MEANS_SQL = CTES + """
SELECT subject, district_id_ranking, count(*) AS members, count(total) AS n, avg(total) AS mean_total,
       avg(zscore) AS mean_zscore, count(*) FILTER (WHERE grade = 'A') / count(*) AS share_a
FROM zs GROUP BY ALL
"""

RANK_TIES_SQL = CTES + """
SELECT stream, island_rank, count(*) AS students, min(zscore) AS zscore,
       CAST(island_rank + count(*) AS INTEGER) AS next_rank
FROM final WHERE ranked AND island_rank IS NOT NULL
GROUP BY stream, island_rank HAVING count(*) >= 2
"""

CENTRE_SUMMARY_SQL = CTES + """
SELECT c.centre_id, ec.centre_name, ec.district_id, count(*) AS registered,
       count(*) FILTER (WHERE c.marks_status = 'usable') AS with_marks,
       count(f.zscore) AS with_zscore, avg(f.zscore) AS mean_zscore
FROM cand c LEFT JOIN final f ON f.index_no = c.index_no
LEFT JOIN exam_centres ec ON ec.centre_id = c.centre_id
GROUP BY c.centre_id, ec.centre_name, ec.district_id
"""

SCHOOL_SUMMARY_SQL = CTES + """
SELECT c.school, count(*) AS candidates, count(f.index_no) AS with_result, avg(f.zscore) AS mean_zscore,
       min(f.island_rank) AS best_island_rank,
       coalesce(sum(CAST(f.subject1_result = 'A' AS BIGINT) + 0), 0)
       + coalesce(sum(CAST(f.subject2_result = 'A' AS BIGINT)), 0)
       + coalesce(sum(CAST(f.subject3_result = 'A' AS BIGINT)), 0) AS a_grades
FROM cand c LEFT JOIN final f ON f.index_no = c.index_no
GROUP BY c.school
"""

PART_CORRELATION_SQL = CTES + """,
r AS (SELECT subject, part1, part2 FROM cohorts WHERE part1 BETWEEN 0 AND 100 AND part2 BETWEEN 0 AND 100)
SELECT subject, count(*) AS n, avg(part1) AS mean1, avg(part2) AS mean2, avg(part2 - part1) AS mean_gap,
       CASE WHEN count(*) >= 2 AND var_pop(part1) > 0 AND var_pop(part2) > 0 THEN corr(part1, part2) END
         AS corr
FROM r GROUP BY subject
"""

MARK_DISTRIBUTION_SQL = CTES + """,
p AS (
  SELECT subject, 'part1' AS part, part1 AS mark FROM cohorts
  UNION ALL SELECT subject, 'part2' AS part, part2 AS mark FROM cohorts)
SELECT subject, part, CAST(least(floor(mark / 5) * 5, 95) AS INTEGER) AS bin_start, count(*) AS students
FROM p WHERE mark BETWEEN 0 AND 100 GROUP BY ALL
"""

ABSENTEES_SQL = CTES + """
SELECT index_no, subject, centre_id,
       CASE WHEN marks_status IS NULL THEN 'no_marks_row' WHEN marks_status = 'conflict' THEN 'conflict'
            ELSE 'absent' END AS cause
FROM cohorts WHERE total IS NULL
"""

DISTRICT_CONSISTENCY_SQL = r"""
WITH e AS (SELECT district_id, min(district) AS expected FROM exam_districts GROUP BY district_id),
j AS (
  SELECT s.index_no, s.district_id_ranking, s.district_ranking, e.district_id AS known, e.expected
  FROM students s LEFT JOIN e ON e.district_id = s.district_id_ranking),
k AS (
  SELECT index_no, district_id_ranking, district_ranking,
         CASE WHEN district_id_ranking IS NULL OR known IS NULL THEN NULL ELSE expected END AS expected,
         CASE WHEN district_id_ranking IS NULL THEN 'null_id'
              WHEN known IS NULL THEN 'unknown_id'
              WHEN district_ranking IS NULL THEN 'null_name'
              WHEN district_ranking = expected THEN NULL
              WHEN lower(regexp_replace(district_ranking, '^\s+|\s+$', '', 'g'))
                   = lower(regexp_replace(expected, '^\s+|\s+$', '', 'g')) THEN 'case_or_space'
              ELSE 'other_name' END AS issue
  FROM j)
SELECT * FROM k WHERE issue IS NOT NULL
"""

_MARK_COLS = [f"subject{s}_part{p}" for s in (1, 2, 3) for p in (1, 2)] + \
             [f"sub{s}_p{p}_datetime" for s in (1, 2, 3) for p in (1, 2)]

QUARANTINE_MARKS_SQL = f"""
WITH per AS (
  SELECT index_no, count(*) AS rows, count(DISTINCT ({', '.join(_MARK_COLS)})) AS versions,
         bool_or({' OR '.join(f'coalesce({c} < 0 OR {c} > 100, FALSE)' for c in _MARK_COLS[:6])}) AS oor
  FROM marks GROUP BY index_no),
r AS (
  SELECT index_no, rows, versions,
         list_sort(list_filter([
           CASE WHEN versions > 1 THEN 'conflict' END,
           CASE WHEN index_no NOT IN (SELECT index_no FROM students) THEN 'orphan' END,
           CASE WHEN oor THEN 'out_of_range' END,
           CASE WHEN rows > versions THEN 'repeat' END], lambda x: x IS NOT NULL)) AS reasons
  FROM per)
SELECT * FROM r WHERE len(reasons) > 0
"""

ORPHAN_MARKS_SQL = f"""
WITH o AS (SELECT * FROM marks WHERE index_no NOT IN (SELECT index_no FROM students)),
d AS (SELECT DISTINCT * FROM o)
SELECT r.index_no, r.rows, d2.marks, d2.first_entry, d2.last_entry
FROM (SELECT index_no, count(*) AS rows FROM o GROUP BY index_no) r
JOIN (SELECT index_no,
             CAST(sum({' + '.join(f'CAST({c} IS NOT NULL AS BIGINT)' for c in _MARK_COLS[:6])}) AS BIGINT)
               AS marks,
             min(least({', '.join(_MARK_COLS[6:])})) AS first_entry,
             max(greatest({', '.join(_MARK_COLS[6:])})) AS last_entry
      FROM d GROUP BY index_no) d2 ON d2.index_no = r.index_no
"""

_PAPERS_SQL = " UNION ALL ".join(
    f"SELECT index_no, {s} AS slot, {p} AS part, subject{s}_part{p} AS mark, sub{s}_p{p}_datetime AS entered_on "
    f"FROM (SELECT DISTINCT * FROM marks)"
    for s in (1, 2, 3) for p in (1, 2))

ENTRY_TIME_AUDIT_SQL = f"""
SELECT index_no, CAST(slot AS INTEGER) AS slot, CAST(part AS INTEGER) AS part, mark, entered_on,
       CASE WHEN mark IS NULL THEN 'time_without_mark' ELSE 'mark_without_time' END AS issue
FROM ({_PAPERS_SQL}) p
WHERE (mark IS NULL) <> (entered_on IS NULL)
"""

DAILY_ENTRY_COUNTS_SQL = f"""
SELECT CAST(entered_on AS DATE) AS day, CAST(slot AS INTEGER) AS slot, CAST(part AS INTEGER) AS part,
       count(*) AS papers, count(mark) AS with_mark
FROM ({_PAPERS_SQL}) p WHERE entered_on IS NOT NULL GROUP BY ALL
"""

GRADE_BOUNDARY_SEARCH_SQL = CTES + """,
q(grade, quota) AS (VALUES ('A', 5.5), ('B', 15.5), ('C', 37.5), ('S', 69.5)),
n AS (SELECT subject, count(total) AS n FROM cohorts GROUP BY subject),
m AS (SELECT CAST(range AS INTEGER) AS m FROM range(0, 102)),
ge AS (
  SELECT c.subject, m.m, count(c.total) AS k
  FROM m JOIN cohorts c ON c.total >= m.m GROUP BY ALL),
fits AS (
  SELECT sj.subject, q.grade, n.n, m.m, coalesce(ge.k, 0) AS k
  FROM subjects sj CROSS JOIN q CROSS JOIN m
  JOIN n ON n.subject = sj.subject
  LEFT JOIN ge ON ge.subject = sj.subject AND ge.m = m.m
  WHERE coalesce(ge.k, 0) <= q.quota * n.n / 100)
SELECT sj.subject, q.grade,
       CASE WHEN n.n > 0 THEN (SELECT min(m) FROM fits c WHERE c.subject = sj.subject AND c.grade = q.grade) END
         AS cutoff,
       CASE WHEN n.n > 0 THEN (SELECT k FROM fits c WHERE c.subject = sj.subject AND c.grade = q.grade
                               ORDER BY m LIMIT 1) / n.n END AS share
FROM subjects sj CROSS JOIN q JOIN n ON n.subject = sj.subject
"""


def _namespaced(sql: str, prefix: str, names: list[str]) -> str:
    """Prefix CTE names outside string literals, to use one CTE chain twice in a query."""
    import re

    parts = sql.split("'")
    for i in range(0, len(parts), 2):
        for n in names:
            parts[i] = re.sub(rf"\b{n}\b", prefix + n, parts[i])
    return "'".join(parts)


_CTE_NAMES = ["mk_rows", "mk_keys", "usable", "cand", "cohort_map", "subjects", "cohorts0", "cohorts",
              "stats0", "stats", "zs", "streams", "comp0", "comp", "rk", "final", "report_districts"]

_PAPER_LIST = [(s, p) for s in (1, 2, 3) for p in (1, 2)]

# Considered feed entries, the winning entry per paper, and the merged marks table.
APPLIED_CTES = """
WITH a_rows AS (SELECT DISTINCT * FROM marks),
a_keys AS (SELECT index_no, count(*) AS versions FROM a_rows GROUP BY index_no),
a_usable AS (
  SELECT r.* FROM a_rows r JOIN a_keys k ON k.index_no = r.index_no
  WHERE k.versions = 1 AND r.index_no IN (SELECT index_no FROM students)),
a_ent AS (
  SELECT DISTINCT * FROM mark_entries
  WHERE entered_at IS NOT NULL AND slot BETWEEN 1 AND 3 AND part BETWEEN 1 AND 2
    AND index_no IN (SELECT index_no FROM students)
    AND index_no NOT IN (SELECT index_no FROM a_keys WHERE versions > 1)),
a_win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY index_no, slot, part ORDER BY entered_at DESC, entry_id DESC) AS rn
    FROM a_ent) WHERE rn = 1),
a_all_keys AS (SELECT index_no FROM a_usable UNION SELECT index_no FROM a_win),
applied AS (
  SELECT k.index_no,
""" + ",\n".join(
    f"    CASE WHEN w{s}{p}.index_no IS NOT NULL THEN w{s}{p}.mark ELSE u.subject{s}_part{p} END AS subject{s}_part{p}"
    for s, p in _PAPER_LIST) + ",\n" + ",\n".join(
    f"    CASE WHEN w{s}{p}.index_no IS NOT NULL THEN w{s}{p}.entered_at ELSE u.sub{s}_p{p}_datetime END"
    f" AS sub{s}_p{p}_datetime" for s, p in _PAPER_LIST) + ",\n" + ",\n".join(
    f"    w{s}{p}.index_no IS NOT NULL AS keyed_s{s}_p{p}" for s, p in _PAPER_LIST) + """
  FROM a_all_keys k LEFT JOIN a_usable u ON u.index_no = k.index_no
""" + "\n".join(
    f"  LEFT JOIN a_win w{s}{p} ON w{s}{p}.index_no = k.index_no AND w{s}{p}.slot = {s} AND w{s}{p}.part = {p}"
    for s, p in _PAPER_LIST) + ")"

_APPLIED_COLS = ", ".join(["index_no"] + [f"subject{s}_part{p}" for s, p in _PAPER_LIST]
                          + [f"sub{s}_p{p}_datetime" for s, p in _PAPER_LIST])

APPLY_MARK_ENTRIES_SQL = APPLIED_CTES + f"\nSELECT {_APPLIED_COLS} FROM applied"

STREAM_APPLY_MARK_ENTRIES_SQL = APPLY_MARK_ENTRIES_SQL


def _corrected_ctes() -> str:
    body = _namespaced(scoring_ctes(marks=f"(SELECT {_APPLIED_COLS} FROM applied)"), "new_", _CTE_NAMES)
    return APPLIED_CTES + ",\n" + body.strip()[len("WITH"):]


CORRECTED_FINAL_RESULTS_SQL = _corrected_ctes() + \
    f"\nSELECT {FINAL_COLS}, island_rank, district_rank FROM new_final"

STREAM_LIVE_TOP_ISLAND_SQL = _corrected_ctes() + """
SELECT name, index_no, stream, subject1, subject1_result, subject2, subject2_result,
       subject3, subject3_result, island_rank, district_ranking AS district
FROM new_final WHERE stream IN ('MATHS', 'BIO', 'ICT (MATHS)') AND island_rank <= 20
"""

RESULT_CHANGES_SQL = _corrected_ctes() + ",\n" + scoring_ctes().strip()[len("WITH"):] + """,
pairs AS (
  SELECT o.index_no, o.stream, o.zscore AS old_zscore, n.zscore AS new_zscore,
         o.island_rank AS old_island_rank, n.island_rank AS new_island_rank,
         o.district_rank AS old_district_rank, n.district_rank AS new_district_rank,
         CAST((o.subject1_result IS DISTINCT FROM n.subject1_result) AS INTEGER)
         + CAST((o.subject2_result IS DISTINCT FROM n.subject2_result) AS INTEGER)
         + CAST((o.subject3_result IS DISTINCT FROM n.subject3_result) AS INTEGER) AS grades_changed
  FROM final o JOIN new_final n ON n.index_no = o.index_no)
SELECT * FROM pairs
WHERE grades_changed > 0
   OR old_island_rank IS DISTINCT FROM new_island_rank
   OR old_district_rank IS DISTINCT FROM new_district_rank
   OR (old_zscore IS NULL) <> (new_zscore IS NULL)
   OR abs(old_zscore - new_zscore) > 1e-9 * greatest(abs(old_zscore), abs(new_zscore))
"""

_SNAPSHOT_MARK = "CASE " + " ".join(
    f"WHEN e.slot = {s} AND e.part = {p} THEN u.subject{s}_part{p}" for s, p in _PAPER_LIST) + " END"

RESCRUTINY_OUTCOMES_SQL = APPLIED_CTES + f""",
seq AS (
  SELECT *, lag(mark) OVER (PARTITION BY index_no, slot, part ORDER BY entered_at, entry_id) AS prev,
         row_number() OVER (PARTITION BY index_no, slot, part ORDER BY entered_at, entry_id) AS pos
  FROM a_ent),
r AS (
  SELECT e.entry_id, e.index_no, e.slot, e.part,
         CASE WHEN e.pos > 1 THEN e.prev ELSE {_SNAPSHOT_MARK} END AS old_mark, e.mark AS new_mark
  FROM seq e LEFT JOIN a_usable u ON u.index_no = e.index_no
  WHERE e.reason = 'rescrutiny')
SELECT *, NOT (old_mark IS NOT DISTINCT FROM new_mark) AS changed FROM r
"""

CORRECTION_SUMMARY_SQL = APPLIED_CTES + f""",
pairs AS (
  SELECT e.slot, e.part, {_SNAPSHOT_MARK} AS old, e.mark AS new
  FROM a_win e LEFT JOIN (SELECT r.* FROM a_rows r JOIN a_keys k ON k.index_no = r.index_no
                          WHERE k.versions = 1) u ON u.index_no = e.index_no)
SELECT slot, part, count(*) AS papers,
       count(*) FILTER (WHERE old IS DISTINCT FROM new) AS changed,
       count(*) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL AND new > old) AS raised,
       count(*) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL AND new < old) AS lowered,
       avg(new - old) AS mean_change
FROM pairs GROUP BY slot, part
"""


def _backlog_sql(rules: Rules = DEFAULT_RULES) -> str:
    cohort_map = [(st.name, subj, i + 1) for st in rules.streams for i, subj in enumerate(st.slots) if subj]

    def pick(tmpl):
        return "CASE m.slot " + " ".join(f"WHEN {n} THEN a.{tmpl.format(n=n)}" for n in (1, 2, 3)) + " END"

    return APPLIED_CTES + f""",
cm(stream, subject, slot) AS (VALUES {_values(cohort_map)}),
rows AS (
  SELECT s.centre_id, m.subject,
         {pick('subject{n}_part1')} AS m1, coalesce({pick('keyed_s{n}_p1')}, FALSE) AS k1,
         {pick('subject{n}_part2')} AS m2, coalesce({pick('keyed_s{n}_p2')}, FALSE) AS k2
  FROM students s JOIN cm m ON m.stream = s.subject_group_id
  LEFT JOIN applied a ON a.index_no = s.index_no)
SELECT centre_id, subject, 'part1' AS part, count(*) AS members,
       count(*) FILTER (WHERE m1 IS NULL AND NOT k1) AS outstanding FROM rows GROUP BY ALL
UNION ALL
SELECT centre_id, subject, 'part2' AS part, count(*) AS members,
       count(*) FILTER (WHERE m2 IS NULL AND NOT k2) AS outstanding FROM rows GROUP BY ALL
"""


MARKING_BACKLOG_SQL = _backlog_sql()

STREAM_BACKLOG_LIVE_SQL = MARKING_BACKLOG_SQL

_SNAPSHOT_PAPERS = " UNION ALL ".join(
    f"SELECT index_no, {s} AS slot, {p} AS part, subject{s}_part{p} AS mark, NULL AS entry_id, sub{s}_p{p}_datetime AS valid_from FROM a_usable"
    for s, p in _PAPER_LIST)

MARK_HISTORY_SQL = APPLIED_CTES + f""",
versions AS (
  SELECT * FROM ({_SNAPSHOT_PAPERS}) WHERE mark IS NOT NULL OR valid_from IS NOT NULL
  UNION ALL
  SELECT index_no, slot, part, mark, entry_id, entered_at FROM a_ent),
numbered AS (
  SELECT *, row_number() OVER paper AS version, lead(valid_from) OVER paper AS valid_to,
         count(*) OVER (PARTITION BY index_no, slot, part) AS n
  FROM versions
  WINDOW paper AS (PARTITION BY index_no, slot, part ORDER BY entry_id IS NOT NULL, valid_from, entry_id))
SELECT index_no, CAST(slot AS INTEGER) AS slot, CAST(part AS INTEGER) AS part, CAST(version AS INTEGER) AS version,
       mark, entry_id, valid_from, valid_to, version = n AS is_current
FROM numbered
"""

STREAM_DEDUPE_ENTRIES_SQL = "SELECT DISTINCT * FROM mark_entries"

STREAM_LATE_ENTRIES_SQL = """
SELECT DISTINCT entry_id, index_no, centre_id, entered_at, received_at,
       CASE WHEN entered_at IS NOT NULL
            THEN CAST(floor(date_diff('microsecond', entered_at, received_at) / 1000000.0) AS BIGINT) END
         AS lateness_seconds,
       CASE WHEN entered_at IS NULL THEN 'no_event_time' ELSE 'late' END AS cause
FROM mark_entries
WHERE entered_at IS NULL OR date_diff('microsecond', entered_at, received_at) > CAST(86400000000 AS BIGINT)
"""

STREAM_ENTRY_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM mark_entries
  WHERE entered_at IS NOT NULL AND date_diff('microsecond', entered_at, received_at) <= CAST(86400000000 AS BIGINT))
SELECT centre_id, date_trunc('hour', entered_at) AS window_start,
       date_trunc('hour', entered_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS entries, count(DISTINCT index_no) AS candidates,
       count(*) FILTER (WHERE mark IS NULL) AS absent_marks
FROM e GROUP BY ALL
"""

STREAM_OPERATOR_ACTIVITY_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM mark_entries
  WHERE entered_at IS NOT NULL AND date_diff('microsecond', entered_at, received_at) <= 7 * CAST(86400000000 AS BIGINT))
SELECT operator, CAST(entered_at AS DATE) AS day, count(*) AS entries,
       count(DISTINCT (index_no, slot, part)) AS papers,
       count(*) FILTER (WHERE lower(reason) = 'correction') AS corrections,
       count(*) FILTER (WHERE reason = 'rescrutiny') AS rescrutiny
FROM e GROUP BY ALL
"""

CONFLICTING_MARKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM marks),
k AS (SELECT index_no FROM d GROUP BY index_no HAVING count(*) > 1),
r AS (SELECT index_no, count(*) AS rows FROM marks WHERE index_no IN (SELECT index_no FROM k) GROUP BY index_no),
v AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT index_no, '{c}' AS col_name, count(DISTINCT {c}) + CAST(bool_or({c} IS NULL) AS BIGINT) AS n_values"
    f" FROM marks WHERE index_no IN (SELECT index_no FROM k) GROUP BY index_no"
    for c in _MARK_COLS) + """)
SELECT v.index_no, v.col_name AS "column", v.n_values, r.rows FROM v JOIN r ON r.index_no = v.index_no
WHERE v.n_values > 1
"""


def _profile_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS tbl, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) >= 2)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) >= 2)) AS conflicting_keys"""


LOAD_TABLES_SQL = "\nUNION ALL".join(_profile_sql(t, k) for t, k in (
    ("students", "index_no"), ("marks", "index_no"), ("exam_centres", "centre_id"),
    ("exam_districts", "district_id")))
