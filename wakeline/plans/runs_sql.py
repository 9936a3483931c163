"""DuckDB reference queries for the benchmark run plans."""

_RUNS = """documents AS (
    SELECT string_split(path, '/') AS parts, array_to_string(parts[:-2], '/') AS run_dir, parts[-1] AS file_name,
        CASE WHEN json_valid(content) THEN content END AS doc
    FROM run_files),
objects AS (SELECT * FROM documents WHERE json_type(doc) = 'OBJECT' AND parts[-3] IN ('standalone', 'cluster')),
runs AS (
    SELECT s.parts[-3] AS mode, s.parts[-2] AS run_timestamp,
        m.doc ->> 'benchmark_name' AS benchmark_name,
        m.doc ->> 'benchmark_program' AS benchmark_program,
        m.doc ->> 'benchmark_command_shell' AS benchmark_command_shell,
        m.doc ->> 'master' AS master,
        m.doc ->> '$.data_sizes.raw.path' AS raw_input_path,
        (m.doc ->> '$.data_sizes.raw.content_size_bytes')::BIGINT AS raw_content_size_bytes,
        m.doc ->> '$.data_sizes.raw.content_size_human' AS raw_content_size_human,
        m.doc ->> '$.data_sizes.processed.path' AS processed_input_path,
        (m.doc ->> '$.data_sizes.processed.content_size_bytes')::BIGINT AS processed_content_size_bytes,
        m.doc ->> '$.data_sizes.processed.content_size_human' AS processed_content_size_human,
        (m.doc ->> 'repeats')::BIGINT AS repeats,
        (s.doc ->> 'iterations_total')::BIGINT AS iterations_total,
        (s.doc ->> 'iterations_ok')::BIGINT AS iterations_ok,
        (s.doc ->> 'iterations_failed')::BIGINT AS iterations_failed,
        (s.doc ->> 'duration_avg_seconds_ok')::DOUBLE AS duration_avg_seconds_ok,
        (s.doc ->> 'duration_min_seconds_ok')::DOUBLE AS duration_min_seconds_ok,
        (s.doc ->> 'duration_max_seconds_ok')::DOUBLE AS duration_max_seconds_ok,
        s.run_dir,
        coalesce(array_to_string(s.parts[:-4], '/'), '') AS runs_dir,
        (s.doc -> 'durations_seconds_ok')::DOUBLE[] AS durations
    FROM objects s LEFT JOIN objects m ON m.run_dir = s.run_dir AND m.file_name = 'meta.json'
    WHERE s.file_name = 'summary.json')"""


def _label_sql(expr: str) -> str:
    return f"coalesce(nullif({expr}, ''), 'n/a')"


def _successful_duration_sql(aggregate: str, condition: str = "true") -> str:
    return f"{aggregate}(duration_seconds) FILTER (return_code = 0 AND {condition})"


RUN_SUMMARIES = f"""
SELECT mode, run_dir, count(*) AS iterations_total, {_successful_duration_sql("count")} AS iterations_ok,
    count(*) FILTER (return_code <> 0) AS iterations_failed,
    coalesce(list(duration_seconds ORDER BY iteration) FILTER (return_code = 0), []) AS durations_seconds_ok,
    {_successful_duration_sql("min")} AS duration_min_seconds_ok, {_successful_duration_sql("max")} AS duration_max_seconds_ok,
    {_successful_duration_sql("avg")} AS duration_avg_seconds_ok
FROM run_iterations GROUP BY mode, run_dir"""

RUN_REPORT = f"WITH {_RUNS} SELECT * EXCLUDE (runs_dir, durations) FROM runs ORDER BY mode, run_timestamp, run_dir"

RUN_REPORT_LATEST = f"""
WITH {_RUNS}
SELECT runs_dir, mode, run_timestamp, count(*) OVER (PARTITION BY runs_dir, mode) AS runs_found,
    benchmark_name, iterations_total, iterations_ok, duration_avg_seconds_ok
FROM runs QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY runs_dir, mode)"""

RUN_REPORT_GROUPS = f"""
WITH {_RUNS}
SELECT {_label_sql("benchmark_name")} AS benchmark_name, mode, count(*) AS runs_included,
    coalesce(sum(iterations_ok), 0)::BIGINT AS iterations_ok_total,
    coalesce(sum(iterations_total), 0)::BIGINT AS iterations_total,
    list_avg(flatten(list(durations))) AS duration_avg_seconds_ok,
    list_min(flatten(list(durations))) AS duration_min_seconds_ok,
    list_max(flatten(list(durations))) AS duration_max_seconds_ok,
    array_to_string(list_sort(list(DISTINCT {_label_sql("raw_content_size_human")})), ', ') AS raw_size,
    array_to_string(list_sort(list(DISTINCT {_label_sql("processed_content_size_human")})), ', ') AS processed_size
FROM runs GROUP BY 1, 2 ORDER BY 1, 2"""

RUN_LISTING = f"""
SELECT i.mode, i.run_timestamp, {_label_sql("benchmark_name")} AS benchmark_name,
    {_label_sql("data_sizes.raw.content_size_human")} AS raw_size,
    {_label_sql("data_sizes.processed.content_size_human")} AS processed_size,
    {_successful_duration_sql("count")} || '/' || count(*) AS ok_total,
    coalesce(printf('%.3f', {_successful_duration_sql("avg")}), 'n/a') AS avg_s,
    coalesce(printf('%.3f', {_successful_duration_sql("min")}), 'n/a') AS min_s,
    coalesce(printf('%.3f', {_successful_duration_sql("max")}), 'n/a') AS max_s,
    run_dir
FROM run_iterations i LEFT JOIN run_meta USING (run_dir) GROUP BY ALL ORDER BY 1, 2, run_dir"""

RUN_MODE_COMPARISON = f"""
SELECT {_label_sql("benchmark_name")} AS benchmark_name,
    {_successful_duration_sql("avg", "i.mode = 'standalone'")} AS standalone_avg, {_successful_duration_sql("avg", "i.mode = 'cluster'")} AS cluster_avg,
    cluster_avg / nullif(standalone_avg, 0) AS ratio, cluster_avg - standalone_avg AS delta_seconds
FROM run_iterations i LEFT JOIN run_meta USING (run_dir) GROUP BY 1"""

RUN_SCALE_COMPARISON = f"""
WITH sized AS (
    SELECT run_dir, left(benchmark_name, -4) AS workload, ends_with(benchmark_name, '_5gb') AS is_large,
        data_sizes.raw.content_size_bytes AS raw_bytes, data_sizes.processed.content_size_bytes AS processed_bytes
    FROM run_meta WHERE right(benchmark_name, 4) IN ('_1gb', '_5gb')),
timings AS (
    SELECT workload,
        {_successful_duration_sql("avg", "NOT is_large AND mode = 'standalone'")} AS small_standalone_avg,
        {_successful_duration_sql("avg", "NOT is_large AND mode = 'cluster'")} AS small_cluster_avg,
        {_successful_duration_sql("avg", "is_large AND mode = 'standalone'")} AS large_standalone_avg,
        {_successful_duration_sql("avg", "is_large AND mode = 'cluster'")} AS large_cluster_avg
    FROM sized LEFT JOIN run_iterations USING (run_dir) GROUP BY workload),
growth AS (
    SELECT workload,
        avg(raw_bytes) FILTER (is_large) / nullif(avg(raw_bytes) FILTER (NOT is_large), 0) AS raw_size_ratio,
        avg(processed_bytes) FILTER (is_large) / nullif(avg(processed_bytes) FILTER (NOT is_large), 0)
            AS processed_size_ratio
    FROM sized GROUP BY workload)
SELECT * FROM timings JOIN growth USING (workload)"""

RUN_RELIABILITY = f"""
WITH runs AS (
    SELECT run_dir, mode, {_label_sql("benchmark_name")} AS benchmark_name, repeats, count(iteration) AS iterations,
        count(*) FILTER (return_code <> 0) AS failed, count(*) FILTER (timed_out) AS timeouts,
        coalesce(sum(duration_seconds) FILTER (return_code <> 0), 0) AS seconds
    FROM run_iterations FULL JOIN run_meta USING (run_dir, mode) GROUP BY ALL)
SELECT benchmark_name, mode, count(*) AS runs, count(*) FILTER (iterations < repeats) AS unfinished_runs,
    sum(iterations)::BIGINT AS iterations_total, sum(failed)::BIGINT AS iterations_failed,
    sum(timeouts)::BIGINT AS iterations_timed_out, sum(seconds) AS failed_seconds
FROM runs GROUP BY ALL"""

DATASET_SIZE_PROFILE = """
WITH sizes AS (
    SELECT d.path, 1 + count(*) FILTER (e.is_dir) AS dir_count, count(*) FILTER (NOT e.is_dir) AS file_count,
        coalesce(sum(e.size_bytes) FILTER (NOT e.is_dir), 0)::BIGINT AS n
    FROM storage_entries d LEFT JOIN storage_entries e ON e.path >= d.path || '/' AND e.path < d.path || '0'
    WHERE d.is_dir GROUP BY d.path)
SELECT path, dir_count, file_count, n AS content_size_bytes,
    CASE WHEN n < 1024 THEN n || ' B'
        WHEN n < 1024 ** 2 THEN printf('%.2f KiB', n / 1024)
        WHEN n < 1024 ** 3 THEN printf('%.2f MiB', n / 1024 ** 2)
        WHEN n < 1024 ** 4 THEN printf('%.2f GiB', n / 1024 ** 3)
        ELSE printf('%.2f TiB', n / 1024 ** 4) END AS content_size_human
FROM sizes"""

RUN_ITERATION_LISTING = """SELECT run_dir, coalesce(nullif(benchmark_name, ''), 'n/a') AS benchmark_name,
  iteration, started_at_utc, printf('%.3f', duration_seconds) AS duration_s, return_code,
  CASE WHEN return_code = 0 THEN 'ok' WHEN timed_out THEN 'timed out' ELSE 'failed' END AS outcome,
  stdout_file, stderr_file
FROM run_iterations LEFT JOIN run_meta USING (run_dir) ORDER BY run_dir, iteration"""

COMPACTION_CANDIDATES = """WITH folders AS (
  SELECT regexp_extract(path, '^(.*)/', 1) AS path, count(*) AS data_files, sum(size_bytes)::BIGINT AS size_bytes
  FROM storage_entries WHERE NOT is_dir AND regexp_matches(path, '/[^/_.][^/]*[.]parquet$') GROUP BY 1)
SELECT *, data_files - greatest((size_bytes + 134217727) // 134217728, 1) AS surplus_files
FROM folders WHERE surplus_files > 0 ORDER BY surplus_files DESC, path"""

_REGRESSION_COEFFICIENTS = ",\n        ".join(
    f"CASE WHEN max({mode}_gib) >= 2 * min({mode}_gib) THEN regr_{coefficient}(duration_seconds, {mode}_gib) END"
    f" AS {mode}_{suffix}"
    for mode in ("standalone", "cluster")
    for coefficient, suffix in (
        ("intercept", "fixed_seconds"),
        ("slope", "seconds_per_gib"),
    )
)
RUN_BREAK_EVEN = f"""
WITH timed AS (
    SELECT regexp_replace(benchmark_name, '_[0-9]+gb$', '') AS workload, duration_seconds,
        data_sizes.processed.content_size_bytes / 1073741824 AS gib,
        CASE WHEN i.mode = 'standalone' THEN gib END AS standalone_gib,
        CASE WHEN i.mode = 'cluster' THEN gib END AS cluster_gib
    FROM run_iterations i JOIN run_meta USING (run_dir)
    WHERE return_code = 0 AND NOT i.dry_run AND isfinite(duration_seconds) AND benchmark_name <> '' AND gib > 0),
lines AS (
    SELECT workload,
        {_REGRESSION_COEFFICIENTS}
    FROM timed GROUP BY workload),
compared AS (
    SELECT *, cluster_fixed_seconds - standalone_fixed_seconds AS head_start,
        standalone_seconds_per_gib - cluster_seconds_per_gib AS gain
    FROM lines)
SELECT * EXCLUDE (head_start, gain),
    CASE WHEN head_start > 1e-6 AND gain > 1e-6 THEN head_start / gain END AS break_even_gib
FROM compared"""
