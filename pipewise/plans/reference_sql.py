"""DuckDB SQL that states what each job returns, used to test the Spark jobs.

Each constant is a complete statement over the raw tables registered as
views under their own names (``pipe_segments``, ``pipe_failures``,
``subscribers``, ``risk_scores``, ``networks``, ``scenario_requests``).
Shared building blocks are common table expressions composed below.  The
SQL spells out the same rules as the jobs, independently of Spark.
"""

# ---------------------------------------------------------------- building blocks

CONFORMED = """
conformed AS (
  SELECT network_id, segment_id, material_family, material,
    CASE WHEN regexp_full_match(diameter_mm, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(diameter_mm AS DOUBLE) END AS diameter_mm,
    CASE WHEN isnan(length_m) THEN NULL ELSE length_m END AS length_m,
    install_year, x1, y1, x2, y2
  FROM (SELECT DISTINCT network_id, segment_id, material_family, material, diameter_mm, length_m,
               install_year, x1, y1, x2, y2, survey_note FROM pipe_segments)
  QUALIFY count(*) OVER (PARTITION BY network_id, segment_id) = 1
),
subs AS (
  SELECT network_id, segment_id, max(n_subscribers)::BIGINT AS n_subscribers,
         max(n_sensitive)::BIGINT AS n_sensitive, max(n_critical)::BIGINT AS n_critical
  FROM subscribers GROUP BY ALL
),
failures AS (
  SELECT network_id, segment_id, event_year, day_of_year, event_type, recorded_at FROM pipe_failures
)"""

TYPOLOGY = """CASE WHEN diameter_mm IS NULL THEN 'unknown'
  WHEN diameter_mm <= 50 OR (diameter_mm <= 63 AND material_family = 'Plastique') THEN 'service'
  WHEN diameter_mm >= 300 THEN 'transport' ELSE 'distribution' END"""

TYPOLOGY_SCORE = """CASE typology WHEN 'transport' THEN 1.0e0 WHEN 'distribution' THEN 0.6e0
  WHEN 'service' THEN 0.2e0 ELSE 0.3e0 END"""

DIAMETER_SCORE = "CASE WHEN diameter_mm IS NULL THEN 0.3e0 ELSE least(diameter_mm / 300.0e0, 1.0e0) END"

SUBSCRIBER_SCORE = """CASE WHEN n_subscribers IS NULL THEN 0.0e0 ELSE least(
  (n_subscribers + 2.0e0 * coalesce(n_sensitive, 0) + 3.0e0 * coalesce(n_critical, 0)) / 100.0e0, 1.0e0) END"""

CONSEQUENCE = f"""greatest(least(least((0.0e0 + 0.6e0 * ({TYPOLOGY_SCORE}) + 0.4e0 * ({DIAMETER_SCORE})) / 1.0e0
  + 0.3e0 * ({SUBSCRIBER_SCORE}), 1.0e0) * CASE WHEN typology = 'service' THEN 0.25e0 ELSE 1.0e0 END, 1.0e0), 0.0e0)"""

COST = """CASE WHEN diameter_mm IS NOT NULL AND length_m IS NOT NULL THEN
  300.0e0 * CASE material_family WHEN 'Fonte' THEN 1.15e0 WHEN 'Acier' THEN 1.2e0 WHEN 'Ciment' THEN 1.3e0
  ELSE 1.0e0 END * greatest(least(diameter_mm / 150.0e0, 3.0e0), 0.7e0) * length_m END"""


def mu(p: str) -> str:
    return f"-ln(1 - greatest(least(coalesce({p}, 0.0e0), 0.999999e0), 0.0e0))"


def grade(h: int) -> str:
    g = " + ".join(f"(risk_h{h} > e{h}[{i}])::INT" for i in range(1, 5))
    return f"CASE WHEN typology = 'service' THEN least(1 + {g}, 3) ELSE 1 + {g} END"


QS = "[0.5e0, 0.75e0, 0.9e0, 0.97e0]"

ENRICHED = "WITH " + CONFORMED + f""",
base AS (
  SELECT c.*, s.n_subscribers, s.n_sensitive, s.n_critical, r.score_h1, r.score_h3, r.score_h5
  FROM conformed c
  LEFT JOIN subs s ON s.network_id = c.network_id AND s.segment_id = c.segment_id
  LEFT JOIN risk_scores r ON r.network_id = c.network_id AND r.segment_id = c.segment_id
),
typed AS (SELECT *, {TYPOLOGY} AS typology FROM base),
conseq AS (SELECT *, {CONSEQUENCE} AS consequence FROM typed),
risks AS (
  SELECT *, coalesce(score_h1, 0.0e0) * consequence AS risk_h1, coalesce(score_h3, 0.0e0) * consequence AS risk_h3,
         coalesce(score_h5, 0.0e0) * consequence AS risk_h5
  FROM conseq
),
edges AS (
  SELECT network_id, quantile_cont(risk_h1, {QS}) AS e1, quantile_cont(risk_h3, {QS}) AS e3,
         quantile_cont(risk_h5, {QS}) AS e5
  FROM risks GROUP BY network_id
),
recent AS (SELECT network_id, segment_id, count(*) AS n FROM failures WHERE event_year > 2014 GROUP BY ALL),
enriched AS (
  SELECT k.network_id, k.segment_id, material_family, material, diameter_mm, length_m, install_year,
         x1, y1, x2, y2, n_subscribers, n_sensitive, n_critical, score_h1, score_h3, score_h5, typology,
         consequence, {grade(1)} AS grade_h1, {grade(3)} AS grade_h3, {grade(5)} AS grade_h5,
         coalesce(rc.n, 0)::BIGINT AS recent_failures, coalesce(n_subscribers, 0)::BIGINT AS population_served,
         round_even({COST}, 0) AS renewal_cost
  FROM risks k JOIN edges e ON e.network_id = k.network_id
  LEFT JOIN recent rc ON rc.network_id = k.network_id AND rc.segment_id = k.segment_id
),
scoped AS (
  SELECT * FROM enriched WHERE network_id IN (SELECT network_id FROM networks) AND install_year <= 2100
),
groups AS (SELECT network_id FROM networks),
seg_failures AS (SELECT network_id, segment_id, count(*) AS n FROM failures GROUP BY ALL)
"""

PLAIN = "WITH " + CONFORMED + "\n"

# ---------------------------------------------------------------- queries

CONFORM_SEGMENTS = PLAIN + "SELECT * FROM conformed"

SEGMENTS_QUARANTINE = """
WITH versions AS (
  SELECT network_id, segment_id, count(*) AS n_versions
  FROM (SELECT DISTINCT network_id, segment_id, material_family, material, diameter_mm, length_m,
               install_year, x1, y1, x2, y2, survey_note FROM pipe_segments)
  GROUP BY network_id, segment_id
),
counted AS (
  SELECT network_id, segment_id, count(*)::BIGINT AS n_rows FROM pipe_segments GROUP BY network_id, segment_id
)
SELECT c.network_id, c.segment_id, c.n_rows, 'conflicting_rows' AS reason
FROM counted c JOIN versions v USING (network_id, segment_id)
WHERE v.n_versions > 1"""

INGEST_FAILURE_LOG = PLAIN + "SELECT * FROM failures"

CONFORM_SUBSCRIBERS = PLAIN + "SELECT * FROM subs"

NETWORK_CATALOG = """
SELECT network_id, name, center_lat, center_lon, zoom, row_number() OVER () = 1 AS is_default
FROM networks
"""

ATTACH_SCORES = PLAIN + """
SELECT c.network_id, c.segment_id, r.score_h1, r.score_h3, r.score_h5 FROM conformed c
LEFT JOIN risk_scores r ON r.network_id = c.network_id AND r.segment_id = c.segment_id"""

ATTACH_SUBSCRIBERS = PLAIN + """
SELECT c.network_id, c.segment_id, s.n_subscribers, s.n_sensitive, s.n_critical FROM conformed c
LEFT JOIN subs s ON s.network_id = c.network_id AND s.segment_id = c.segment_id"""

RECENT_FAILURES = PLAIN + """
SELECT c.network_id, c.segment_id, count(f.segment_id)::BIGINT AS recent_failures FROM conformed c
LEFT JOIN failures f ON f.network_id = c.network_id AND f.segment_id = c.segment_id AND f.event_year > 2014
GROUP BY ALL"""

TYPOLOGY_Q = PLAIN + f"SELECT network_id, segment_id, {TYPOLOGY} AS typology FROM conformed"

TYPOLOGY_SCORE_Q = PLAIN + f"""
SELECT network_id, segment_id, {TYPOLOGY_SCORE} AS typology_score
FROM (SELECT *, {TYPOLOGY} AS typology FROM conformed)"""

DIAMETER_SCORE_Q = PLAIN + f"SELECT network_id, segment_id, {DIAMETER_SCORE} AS diameter_score FROM conformed"

SUBSCRIBER_SCORE_Q = PLAIN + f"""
SELECT c.network_id, c.segment_id, {SUBSCRIBER_SCORE} AS subscriber_score FROM conformed c
LEFT JOIN subs s ON s.network_id = c.network_id AND s.segment_id = c.segment_id"""

CONSEQUENCE_Q = PLAIN + f"""
SELECT network_id, segment_id, {CONSEQUENCE} AS consequence FROM (
  SELECT c.*, s.n_subscribers, s.n_sensitive, s.n_critical, {TYPOLOGY} AS typology FROM conformed c
  LEFT JOIN subs s ON s.network_id = c.network_id AND s.segment_id = c.segment_id)"""

REPLACEMENT_COST = PLAIN + f"SELECT network_id, segment_id, {COST} AS cost FROM conformed"

POPULATION_SERVED = PLAIN + """
SELECT c.network_id, c.segment_id, coalesce(s.n_subscribers, 0)::BIGINT AS population_served FROM conformed c
LEFT JOIN subs s ON s.network_id = c.network_id AND s.segment_id = c.segment_id"""

EXPECTED_FAILURES = PLAIN + f"""
SELECT c.network_id, c.segment_id, {mu('r.score_h1')} AS mu_h1, {mu('r.score_h3')} AS mu_h3,
       {mu('r.score_h5')} AS mu_h5
FROM conformed c LEFT JOIN risk_scores r ON r.network_id = c.network_id AND r.segment_id = c.segment_id"""

RENEWAL_BENEFIT = ENRICHED + f"""
SELECT network_id, segment_id, delta_mu, delta_mu * consequence AS benefit,
       CASE WHEN cost <> 0 THEN delta_mu * consequence / cost END AS ratio
FROM (SELECT *, CASE WHEN length_m IS NOT NULL THEN
        greatest({mu('score_h3')} - 0.02e0 * (length_m / 1000.0e0) * 3.0e0, 0.0e0) END AS delta_mu,
        {COST} AS cost FROM enriched)"""

RISK_GRADE = ENRICHED + """
SELECT k.network_id, k.segment_id, risk_h3 AS risk,
       1 + (risk_h3 > e3[1])::INT + (risk_h3 > e3[2])::INT + (risk_h3 > e3[3])::INT + (risk_h3 > e3[4])::INT AS grade
FROM risks k JOIN edges e ON e.network_id = k.network_id"""

GRADE_HORIZONS = ENRICHED + "SELECT network_id, segment_id, grade_h1, grade_h3, grade_h5 FROM enriched"

ENRICHED_SEGMENTS = ENRICHED + "SELECT * FROM enriched"

TO_WGS84 = PLAIN + """
SELECT c.network_id, c.segment_id,
  round(n.center_lon + x1 / (111320.0e0 * cos(radians(n.center_lat))), 6) AS lon1,
  round(n.center_lat + y1 / 111320.0e0, 6) AS lat1,
  round(n.center_lon + x2 / (111320.0e0 * cos(radians(n.center_lat))), 6) AS lon2,
  round(n.center_lat + y2 / 111320.0e0, 6) AS lat2
FROM conformed c JOIN networks n ON n.network_id = c.network_id"""

BOXES = """
boxes AS (
  SELECT r.request_id, r.network_id,
    (least(bbox[1], bbox[3]) - n.center_lon) * 111320.0e0 * cos(radians(n.center_lat)) AS x_min,
    (least(bbox[2], bbox[4]) - n.center_lat) * 111320.0e0 AS y_min,
    (greatest(bbox[1], bbox[3]) - n.center_lon) * 111320.0e0 * cos(radians(n.center_lat)) AS x_max,
    (greatest(bbox[2], bbox[4]) - n.center_lat) * 111320.0e0 AS y_max
  FROM scenario_requests r JOIN networks n ON n.network_id = r.network_id
  WHERE bbox IS NOT NULL AND len(bbox) = 4
    AND list_count(list_filter(bbox, lambda v: v IS NOT NULL AND NOT isnan(v))) = 4
)"""

TO_LOCAL = "WITH " + BOXES + " SELECT * FROM boxes"

BBOX_FILTER = PLAIN + "," + BOXES + """
SELECT b.request_id, c.network_id, c.segment_id FROM conformed c JOIN boxes b ON b.network_id = c.network_id
WHERE (x1 BETWEEN x_min AND x_max AND y1 BETWEEN y_min AND y_max)
   OR (x2 BETWEEN x_min AND x_max AND y2 BETWEEN y_min AND y_max)"""

PARAMETRIC_HAZARD = PLAIN + """
SELECT network_id, segment_id, year::INT AS year,
  0.08e0 * CASE material WHEN 'Fonte grise' THEN 3.0e0 WHEN 'Fonte ductile' THEN 0.8e0 WHEN 'PVC collé' THEN 2.2e0
    WHEN 'PVC' THEN 0.9e0 WHEN 'PEHD' THEN 0.5e0 WHEN 'Acier' THEN 1.6e0 WHEN 'Amiante-ciment' THEN 2.5e0 END
  * (0.3e0 + pow(CASE WHEN install_year IS NOT NULL THEN greatest((year - install_year)::DOUBLE, 0.0e0) END / 50.0e0, 1.5e0))
  * CASE WHEN diameter_mm < 80 THEN 1.6e0 WHEN diameter_mm >= 300 THEN 0.6e0 ELSE 1.0e0 END
  * (length_m / 1000.0e0) AS rate
FROM conformed, range(2005, 2025) t(year)"""

SEGMENT_CARD = ENRICHED + """
SELECT network_id, segment_id, material_family, material, diameter_mm, length_m, install_year, typology,
  consequence, population_served, recent_failures, renewal_cost, score_h1, score_h3, score_h5, grade_h3,
  (2024 - install_year)::INT AS age,
  CASE grade_h3 WHEN 1 THEN 'low' WHEN 2 THEN 'moderate' WHEN 3 THEN 'watch' WHEN 4 THEN 'priority'
    WHEN 5 THEN 'critical' ELSE 'unscored' END AS grade_label
FROM enriched"""

SEGMENT_LOOKUP = SEGMENT_CARD + """
WHERE (network_id, segment_id) IN (SELECT (network_id, segment_id) FROM failures)"""

CONTRACT_VIOLATIONS = ENRICHED + """
SELECT network_id, segment_id, rule FROM (
  SELECT network_id, segment_id, unnest([
    CASE WHEN material_family IS NULL THEN 'missing_material_family' END,
    CASE WHEN material IS NULL THEN 'missing_material' END,
    CASE WHEN diameter_mm IS NULL THEN 'missing_diameter_mm' END,
    CASE WHEN length_m IS NULL THEN 'missing_length_m' END,
    CASE WHEN install_year IS NULL THEN 'missing_install_year' END,
    CASE WHEN typology IS NULL THEN 'missing_typology' END,
    CASE WHEN consequence IS NULL THEN 'missing_consequence' END,
    CASE WHEN population_served IS NULL THEN 'missing_population_served' END,
    CASE WHEN recent_failures IS NULL THEN 'missing_recent_failures' END,
    CASE WHEN renewal_cost IS NULL THEN 'missing_renewal_cost' END,
    CASE WHEN consequence < 0 OR consequence > 1 THEN 'consequence_range' END,
    CASE WHEN score_h1 < 0 OR score_h1 > 1 THEN 'score_h1_range' END,
    CASE WHEN score_h3 < 0 OR score_h3 > 1 THEN 'score_h3_range' END,
    CASE WHEN score_h5 < 0 OR score_h5 > 1 THEN 'score_h5_range' END,
    CASE WHEN grade_h3 < 1 OR grade_h3 > 5 THEN 'grade_range' END]) AS rule
  FROM enriched)
WHERE rule IS NOT NULL"""

SCOPE_FILTER = ENRICHED + "SELECT network_id, segment_id FROM scoped"

FAILURES_IN_SCOPE = ENRICHED + """
SELECT f.* FROM failures f WHERE (network_id, segment_id) IN (SELECT (network_id, segment_id) FROM scoped)"""

GEOJSON_FEATURES = ENRICHED + """
SELECT s.network_id, s.segment_id, coalesce(grade_h3, 1) AS grade, score_h3, material, diameter_mm, install_year,
  [[round(n.center_lon + x1 / (111320.0e0 * cos(radians(n.center_lat))), 6), round(n.center_lat + y1 / 111320.0e0, 6)],
   [round(n.center_lon + x2 / (111320.0e0 * cos(radians(n.center_lat))), 6), round(n.center_lat + y2 / 111320.0e0, 6)]]
   AS coordinates
FROM scoped s JOIN networks n ON n.network_id = s.network_id WHERE x1 IS NOT NULL"""

SCOPE_KPIS = ENRICHED + f"""
SELECT g.network_id,
  round_even(coalesce(sum(length_m::DECIMAL(28,10)), 0)::DOUBLE / 1000.0e0, 1) AS km,
  count(s.segment_id)::BIGINT AS n_segments,
  round_even(coalesce(sum(CASE WHEN grade_h3 = 5 THEN length_m::DECIMAL(28,10) END), 0)::DOUBLE / 1000.0e0, 1) AS km_grade5,
  round_even(coalesce(avg(2024 - install_year), 0), 1) AS mean_age,
  round_even(coalesce(sum({mu('score_h3')}), 0), 1) AS expected_failures_h3,
  round_even(coalesce(sum(renewal_cost), 0), 0) AS total_cost
FROM groups g LEFT JOIN scoped s ON s.network_id = g.network_id GROUP BY g.network_id"""

DISTINCT_MATERIALS = PLAIN + """
SELECT network_id, material, row_number() OVER (PARTITION BY network_id ORDER BY material COLLATE "C")::INT AS position
FROM (SELECT DISTINCT network_id, material FROM conformed WHERE material IS NOT NULL)"""

GRADE_HISTOGRAM = ENRICHED + """
SELECT g.network_id, t.grade::INT AS grade, count(s.segment_id)::BIGINT AS n_segments
FROM groups g CROSS JOIN range(1, 6) t(grade)
LEFT JOIN scoped s ON s.network_id = g.network_id AND s.grade_h3 = t.grade
GROUP BY ALL"""

FAILURES_BY_MATERIAL = ENRICHED + """
SELECT network_id, material, n_failures,
  row_number() OVER (PARTITION BY network_id ORDER BY n_failures DESC, material COLLATE "C")::INT AS position
FROM (SELECT s.network_id, s.material, sum(f.n)::BIGINT AS n_failures FROM scoped s
      JOIN seg_failures f ON f.network_id = s.network_id AND f.segment_id = s.segment_id
      WHERE s.material IS NOT NULL GROUP BY ALL)"""

LENGTH_BY_MATERIAL = ENRICHED + """
SELECT network_id, material, round_even(km, 2) AS km,
  row_number() OVER (PARTITION BY network_id ORDER BY km DESC, material COLLATE "C")::INT AS position
FROM (SELECT network_id, material, coalesce(sum(length_m::DECIMAL(28,10)), 0)::DOUBLE / 1000.0e0 AS km FROM scoped
      WHERE material IS NOT NULL GROUP BY ALL)"""

INSTALLS_BY_DECADE = ENRICHED + """
SELECT network_id, (floor(install_year / 10) * 10)::INT AS decade, count(*)::BIGINT AS n_segments
FROM scoped GROUP BY ALL"""

FAILURES_BY_YEAR = ENRICHED + """
SELECT g.network_id, t.year::INT AS year, count(f.segment_id)::BIGINT AS n_failures
FROM groups g CROSS JOIN range(2015, 2025) t(year)
LEFT JOIN (SELECT f.* FROM failures f JOIN scoped s ON s.network_id = f.network_id AND s.segment_id = f.segment_id) f
  ON f.network_id = g.network_id AND f.event_year = t.year
GROUP BY ALL"""

CURVE = """,
curve_rows AS (
  SELECT s.network_id, s.segment_id, coalesce(length_m, 0.0e0) AS len, coalesce(f.n, 0) AS nf,
         coalesce(score_h3, 0.0e0) / greatest(coalesce(length_m, 0.0e0), 1.0e0) AS k
  FROM scoped s LEFT JOIN seg_failures f ON f.network_id = s.network_id AND f.segment_id = s.segment_id
),
curve_ranked AS (
  SELECT network_id, segment_id,
    row_number() OVER w - 1 AS r,
    sum(len) OVER w AS cl, sum(nf) OVER w AS cf,
    count(*) OVER (PARTITION BY network_id) AS n,
    sum(len) OVER (PARTITION BY network_id) AS tl, sum(nf) OVER (PARTITION BY network_id) AS tf
  FROM curve_rows
  WINDOW w AS (PARTITION BY network_id ORDER BY k DESC, segment_id COLLATE "C" ROWS UNBOUNDED PRECEDING)
),
curve_points AS (
  SELECT network_id, (r // greatest(1, n // 120) + 1)::INT AS position,
    round_even(cl / greatest(tl, 1.0e0), 4) AS x, round_even(cf / greatest(tf, 1.0e0), 4) AS y
  FROM curve_ranked WHERE r % greatest(1, n // 120) = 0
),
curve AS (
  SELECT network_id, 0 AS position, 0.0e0 AS x, 0.0e0 AS y FROM groups
  UNION ALL SELECT * FROM curve_points
  UNION ALL SELECT network_id, max(position) + 1, 1.0e0, 1.0e0 FROM curve_points GROUP BY network_id
    HAVING arg_max(x, position) < 1
)
"""

CAPTURE_CURVE = ENRICHED + CURVE + "SELECT * FROM curve"

CURVE_CAPTURE_AT = ENRICHED + CURVE + """
SELECT g.network_id, round_even(coalesce(c.y, 0.0e0), 3) AS capture FROM groups g
LEFT JOIN (SELECT network_id, arg_min(y, position) AS y FROM curve WHERE x >= 0.2 GROUP BY ALL) c
  ON c.network_id = g.network_id"""

LENGTH_CAPTURE_AT = PLAIN + """,
rows AS (
  SELECT c.network_id, c.segment_id, coalesce(r.score_h3, 0.0e0) AS s, coalesce(c.length_m, 0.0e0) AS len,
         coalesce(y.n, 0) AS y
  FROM conformed c LEFT JOIN risk_scores r ON r.network_id = c.network_id AND r.segment_id = c.segment_id
  LEFT JOIN (SELECT network_id, segment_id, count(*) AS n FROM failures WHERE event_year BETWEEN 2021 AND 2023
             GROUP BY ALL) y ON y.network_id = c.network_id AND y.segment_id = c.segment_id
),
cum AS (
  SELECT *, sum(len) OVER (PARTITION BY network_id ORDER BY s DESC, segment_id COLLATE "C" ROWS UNBOUNDED PRECEDING) AS cl,
         sum(len) OVER (PARTITION BY network_id) AS tl
  FROM rows
)
SELECT network_id, CASE WHEN sum(y) > 0 THEN sum(CASE WHEN cl <= 0.2e0 * tl THEN y ELSE 0 END) / sum(y) ELSE 0.0e0 END
  AS capture
FROM cum GROUP BY network_id"""

TOP_SEGMENTS = ENRICHED + """
SELECT network_id, rank, segment_id, score_h3 FROM (
  SELECT network_id, segment_id, score_h3,
    row_number() OVER (PARTITION BY network_id ORDER BY score_h3 DESC NULLS LAST, segment_id COLLATE "C")::INT AS rank
  FROM scoped) WHERE rank <= 300"""

SCOPE_PROFILE = ENRICHED + CURVE + """,
cnt AS (SELECT g.network_id, count(s.segment_id) AS n FROM groups g LEFT JOIN scoped s USING (network_id) GROUP BY ALL),
hist AS (
  SELECT g.network_id, t.grade, count(s.segment_id) AS n FROM groups g CROSS JOIN range(1, 6) t(grade)
  LEFT JOIN scoped s ON s.network_id = g.network_id AND s.grade_h3 = t.grade GROUP BY ALL),
fmat AS (
  SELECT network_id, material, n, row_number() OVER (PARTITION BY network_id ORDER BY n DESC, material COLLATE "C") AS p
  FROM (SELECT s.network_id, s.material, sum(f.n) AS n FROM scoped s
        JOIN seg_failures f ON f.network_id = s.network_id AND f.segment_id = s.segment_id
        WHERE s.material IS NOT NULL GROUP BY ALL)),
lmat AS (
  SELECT network_id, material, round_even(km, 2) AS km,
    row_number() OVER (PARTITION BY network_id ORDER BY km DESC, material COLLATE "C") AS p
  FROM (SELECT network_id, material, coalesce(sum(length_m::DECIMAL(28,10)), 0)::DOUBLE / 1000.0e0 AS km FROM scoped
        WHERE material IS NOT NULL GROUP BY ALL)),
dec AS (
  SELECT network_id, decade, n, row_number() OVER (PARTITION BY network_id ORDER BY decade) AS p
  FROM (SELECT network_id, (floor(install_year / 10) * 10)::INT AS decade, count(*) AS n FROM scoped GROUP BY ALL)),
fyear AS (
  SELECT g.network_id, t.year, count(f.segment_id) AS n FROM groups g CROSS JOIN range(2015, 2025) t(year)
  LEFT JOIN (SELECT f.* FROM failures f JOIN scoped s ON s.network_id = f.network_id AND s.segment_id = f.segment_id) f
    ON f.network_id = g.network_id AND f.event_year = t.year GROUP BY ALL),
at20 AS (
  SELECT g.network_id, round_even(coalesce(c.y, 0.0e0), 3) AS capture FROM groups g
  LEFT JOIN (SELECT network_id, arg_min(y, position) AS y FROM curve WHERE x >= 0.2 GROUP BY ALL) c
    ON c.network_id = g.network_id),
body AS (
  SELECT network_id, 'grades' AS series, grade::INT AS position, grade::VARCHAR AS key, n::DOUBLE AS value FROM hist
  UNION ALL SELECT network_id, 'failures_by_material', p, material, n FROM fmat
  UNION ALL SELECT network_id, 'length_by_material', p, material, km FROM lmat
  UNION ALL SELECT network_id, 'decades', p, decade::VARCHAR, n FROM dec
  UNION ALL SELECT network_id, 'failures_by_year', (year - 2014)::INT, year::VARCHAR, n FROM fyear
  UNION ALL SELECT network_id, 'capture_curve', position + 1, x::DECIMAL(12, 4)::DOUBLE::VARCHAR, y FROM curve
)
SELECT network_id, 'n_segments' AS series, 1 AS position, NULL::VARCHAR AS key, n::DOUBLE AS value FROM cnt
UNION ALL SELECT * FROM body WHERE network_id IN (SELECT network_id FROM cnt WHERE n > 0)
UNION ALL SELECT network_id, 'capture_at_20', 1, NULL, capture FROM at20"""

PROFILE_HIGHLIGHTS = ENRICHED + """,
hist AS (
  SELECT g.network_id, t.grade, count(s.segment_id) AS n FROM groups g CROSS JOIN range(1, 6) t(grade)
  LEFT JOIN scoped s ON s.network_id = g.network_id AND s.grade_h3 = t.grade GROUP BY ALL),
modal AS (SELECT network_id, arg_min(grade, (-n, grade)) AS modal_grade FROM hist WHERE n > 0 GROUP BY ALL),
fmat AS (
  SELECT network_id, material, row_number() OVER (PARTITION BY network_id ORDER BY n DESC, material COLLATE "C") AS p
  FROM (SELECT s.network_id, s.material, sum(f.n) AS n FROM scoped s
        JOIN seg_failures f ON f.network_id = s.network_id AND f.segment_id = s.segment_id
        WHERE s.material IS NOT NULL GROUP BY ALL)),
lmat AS (
  SELECT network_id, material, row_number() OVER (PARTITION BY network_id ORDER BY km DESC, material COLLATE "C") AS p
  FROM (SELECT network_id, material, coalesce(sum(length_m), 0) AS km FROM scoped
        WHERE material IS NOT NULL GROUP BY ALL)),
dec AS (SELECT network_id, min(floor(install_year / 10) * 10)::INT AS first_decade,
               max(floor(install_year / 10) * 10)::INT AS last_decade FROM scoped GROUP BY ALL),
fy AS (SELECT s.network_id, count(*) AS n FROM failures f
       JOIN scoped s ON s.network_id = f.network_id AND s.segment_id = f.segment_id
       WHERE f.event_year BETWEEN 2015 AND 2024 GROUP BY ALL)
SELECT g.network_id, m.modal_grade::INT AS modal_grade,
  (SELECT material FROM fmat WHERE fmat.network_id = g.network_id AND p = 1) AS top_failure_material_1,
  (SELECT material FROM fmat WHERE fmat.network_id = g.network_id AND p = 2) AS top_failure_material_2,
  (SELECT material FROM lmat WHERE lmat.network_id = g.network_id AND p = 1) AS top_length_material_1,
  (SELECT material FROM lmat WHERE lmat.network_id = g.network_id AND p = 2) AS top_length_material_2,
  d.first_decade, d.last_decade, coalesce(fy.n, 0)::BIGINT AS failures_10y
FROM groups g LEFT JOIN modal m USING (network_id) LEFT JOIN dec d USING (network_id)
LEFT JOIN fy USING (network_id)"""

NETWORK_SUMMARY = PLAIN + """
SELECT c.network_id, c.n_segments, c.km, c.mean_age, coalesce(f.n, 0)::BIGINT AS n_failures,
  CASE WHEN c.km <> 0 THEN coalesce(f.n, 0) / c.km / 20.0e0 END AS failures_per_km_year
FROM (SELECT network_id, count(*)::BIGINT AS n_segments, sum(length_m) / 1000.0e0 AS km,
             avg(2024 - install_year) AS mean_age FROM conformed GROUP BY ALL) c
LEFT JOIN (SELECT network_id, count(*) AS n FROM failures WHERE event_year BETWEEN 2005 AND 2024 GROUP BY ALL) f
  USING (network_id)"""

SCORE_RESOLUTION = PLAIN + """,
sc AS (SELECT c.network_id, r.score_h3 FROM conformed c
       LEFT JOIN risk_scores r ON r.network_id = c.network_id AND r.segment_id = c.segment_id)
SELECT network_id, count(DISTINCT score_h3)::BIGINT AS n_distinct, count(*)::BIGINT AS n_segments,
  count(*) FILTER (WHERE score_h3 = (SELECT max(score_h3) FROM sc s2 WHERE s2.network_id = sc.network_id))::BIGINT
  AS n_top_ties
FROM sc GROUP BY network_id"""

PRIORITY_PIPE_SUMMARY = ENRICHED + f"""
SELECT network_id, count(*) FILTER (WHERE grade_h3 IN (4, 5))::BIGINT AS n_priority,
  coalesce(sum(length_m) FILTER (WHERE grade_h3 IN (4, 5)), 0) / 1000.0e0 AS km_priority,
  coalesce(sum({mu('score_h3')}) FILTER (WHERE grade_h3 IN (4, 5)), 0) AS expected_failures_h3,
  coalesce(sum(renewal_cost) FILTER (WHERE grade_h3 IN (4, 5)), 0) AS renewal_cost
FROM enriched GROUP BY network_id"""

RENEWAL_RANKING_BASE = ENRICHED + f""",
priced AS (
  SELECT network_id, segment_id, cost, delta_mu, delta_mu * consequence AS benefit,
         CASE WHEN cost <> 0 THEN delta_mu * consequence / cost END AS ratio, length_m
  FROM (SELECT *, CASE WHEN length_m IS NOT NULL THEN
          greatest({mu('score_h3')} - 0.02e0 * (length_m / 1000.0e0) * 3.0e0, 0.0e0) END AS delta_mu,
          {COST} AS cost FROM scoped)
),
ranking AS (
  SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY ratio DESC, segment_id COLLATE "C")::INT
    AS rank, segment_id, ratio, cost, delta_mu, length_m
  FROM priced WHERE ratio IS NOT NULL AND benefit > 0
)"""

RENEWAL_RANKING = RENEWAL_RANKING_BASE + "SELECT network_id, rank, segment_id, ratio, cost, delta_mu FROM ranking"

WALK = """,
walk AS (
  SELECT network_id, 0 AS rank, 2000000.0e0 AS remaining, false AS taken, NULL::VARCHAR AS segment_id,
         NULL::DOUBLE AS cost, NULL::DOUBLE AS delta_mu, NULL::DOUBLE AS length_m
  FROM groups
  UNION ALL
  SELECT w.network_id, r.rank,
    CASE WHEN r.cost <= w.remaining THEN w.remaining - r.cost ELSE w.remaining END,
    r.cost <= w.remaining, r.segment_id, r.cost, r.delta_mu, r.length_m
  FROM walk w JOIN ranking r ON r.network_id = w.network_id AND r.rank = w.rank + 1
),
picks AS (
  SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY rank)::INT AS pick_order,
         segment_id, cost, delta_mu, length_m
  FROM walk WHERE taken
)"""

BUDGET_SELECTION = "WITH RECURSIVE " + RENEWAL_RANKING_BASE[len("WITH "):] + WALK + """
SELECT network_id, pick_order, segment_id, cost, delta_mu FROM picks"""

RENEWAL_SCENARIO = "WITH RECURSIVE " + RENEWAL_RANKING_BASE[len("WITH "):] + WALK + """
SELECT g.network_id, 3 AS horizon, 2000000.0e0 AS budget,
  round_even(coalesce(sum(cost), 0), 0) AS total_cost, count(p.segment_id)::BIGINT AS n_selected,
  round_even(coalesce(sum(length_m::DECIMAL(28,10)), 0)::DOUBLE / 1000.0e0, 2) AS km,
  round_even(coalesce(sum(delta_mu), 0), 2) AS failures_avoided,
  round_even(1.96e0 * sqrt(coalesce(sum(delta_mu), 0)), 2) AS half_width,
  coalesce(list(p.segment_id ORDER BY pick_order) FILTER (WHERE p.segment_id IS NOT NULL), []) AS segment_ids
FROM groups g LEFT JOIN picks p USING (network_id) GROUP BY g.network_id"""

REQUEST_VALIDATION = """
SELECT request_id, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT request_id, list_sort(list_filter([
    CASE WHEN bbox IS NOT NULL AND NOT (len(bbox) = 4
         AND list_count(list_filter(bbox, lambda v: v IS NOT NULL AND NOT isnan(v))) = 4) THEN 'bad_bbox' END,
    CASE WHEN budget_eur IS NULL OR isnan(budget_eur) OR budget_eur <= 0 THEN 'bad_budget' END,
    CASE WHEN horizon_years IS NULL OR horizon_years NOT IN (1, 3, 5) THEN 'bad_horizon' END,
    CASE WHEN row_limit < 0 THEN 'bad_limit' END,
    CASE WHEN network_id NOT IN (SELECT network_id FROM networks) THEN 'unknown_network' END], lambda x: x IS NOT NULL))
    AS reasons
  FROM scenario_requests)"""

# ---------------------------------------------------------------- model inputs

POINT_IN_TIME_FEATURES = PLAIN + """
SELECT c.network_id, c.segment_id, 2018 AS obs_year, (2018 - install_year)::INT AS age, diameter_mm,
  coalesce(f.n, 0)::BIGINT AS past_failures,
  CASE WHEN length_m IS NOT NULL THEN coalesce(f.n, 0) / greatest(length_m / 1000.0e0, 0.01e0) END AS past_rate
FROM conformed c LEFT JOIN (SELECT network_id, segment_id, count(*) AS n FROM failures WHERE event_year < 2018
                            GROUP BY ALL) f ON f.network_id = c.network_id AND f.segment_id = c.segment_id"""

ENCODER = """,
net_rate AS (
  SELECT k.network_id, CASE WHEN k.km <> 0 THEN coalesce(f.n, 0) / k.km END AS global_rate
  FROM (SELECT network_id, sum(length_m) / 1000.0e0 AS km FROM conformed GROUP BY ALL) k
  LEFT JOIN (SELECT network_id, count(*) AS n FROM failures WHERE event_year < 2018 GROUP BY ALL) f USING (network_id)
),
mat AS (
  SELECT c.network_id, c.material, coalesce(sum(length_m), 0.0e0) AS len, coalesce(sum(f.n), 0) AS nf
  FROM conformed c LEFT JOIN (SELECT network_id, segment_id, count(*) AS n FROM failures WHERE event_year < 2018
                              GROUP BY ALL) f ON f.network_id = c.network_id AND f.segment_id = c.segment_id
  WHERE c.material IS NOT NULL GROUP BY ALL
),
encoder AS (
  SELECT m.network_id, m.material, (nf + 20.0e0 * g.global_rate) / (len / 1000.0e0 + 20.0e0) AS rate, g.global_rate
  FROM mat m JOIN net_rate g USING (network_id)
)
"""

RATE_ENCODING_FIT = PLAIN + ENCODER + "SELECT * FROM encoder"

RATE_ENCODING_APPLY = PLAIN + ENCODER + """
SELECT c.network_id, c.segment_id, coalesce(e.rate, g.global_rate) AS material_rate FROM conformed c
LEFT JOIN net_rate g ON g.network_id = c.network_id
LEFT JOIN encoder e ON e.network_id = c.network_id AND e.material = c.material"""

LABELS = """,
labels AS (
  SELECT c.network_id, c.segment_id, coalesce(f.n, 0)::BIGINT AS y, length_m / 1000.0e0 * 3.0e0 AS exposure,
         coalesce(f.n, 0) > 0 AS failed
  FROM conformed c LEFT JOIN (SELECT network_id, segment_id, count(*) AS n FROM failures
                              WHERE event_year >= 2018 AND event_year < 2021 GROUP BY ALL) f
    ON f.network_id = c.network_id AND f.segment_id = c.segment_id
)
"""

HORIZON_LABELS = PLAIN + LABELS + "SELECT * FROM labels"

CALIBRATION_CHOICE = PLAIN + LABELS + """
SELECT network_id, count(*) FILTER (WHERE y > 0)::BIGINT AS n_failed_segments,
  CASE WHEN count(*) FILTER (WHERE y > 0) >= 500 THEN 'isotonic' ELSE 'platt' END AS method
FROM labels GROUP BY network_id"""

OBSERVED_FAILURE_RATES = PLAIN + """,
observed AS (
  SELECT network_id, segment_id, material, year, length_m / 1000.0e0 AS km,
    (floor((year - install_year) / 10.0e0) * 10)::INT AS age_band,
    CASE WHEN diameter_mm IS NULL THEN 'unknown' WHEN diameter_mm < 80 THEN 'small'
         WHEN diameter_mm >= 300 THEN 'large' ELSE 'medium' END AS diameter_class
  FROM conformed, range(2005, 2025) t(year)
  WHERE material IS NOT NULL AND length_m IS NOT NULL AND year >= install_year
)
SELECT network_id, material, age_band, diameter_class, sum(km) AS km_years, coalesce(sum(n), 0)::BIGINT AS n_failures,
  CASE WHEN sum(km) <> 0 THEN coalesce(sum(n), 0) / sum(km) END AS rate
FROM observed o LEFT JOIN (SELECT network_id, segment_id, event_year AS year, count(*) AS n FROM failures GROUP BY ALL) f
  USING (network_id, segment_id, year)
GROUP BY ALL"""

REPAIRED_FAILURE_LOG = """WITH known AS (SELECT DISTINCT network_id, segment_id FROM pipe_segments),
loose AS (
  SELECT network_id, lower(trim(segment_id, ' ')) AS loose, min(segment_id) AS only_id
  FROM known GROUP BY ALL HAVING count(*) = 1
)
SELECT f.network_id, coalesce(k.segment_id, l.only_id) AS segment_id, event_year, day_of_year,
  lower(trim(event_type, ' ')) AS event_type, recorded_at, count(*) AS n_entries
FROM pipe_failures f
LEFT JOIN known k ON k.network_id = f.network_id AND k.segment_id = f.segment_id
LEFT JOIN loose l ON l.network_id = f.network_id AND l.loose = lower(trim(f.segment_id, ' '))
WHERE coalesce(k.segment_id, l.only_id) IS NOT NULL
GROUP BY ALL"""

# ---------------------------------------------------------------- planning requests

REQUEST_SCOPES = f""",
valid AS (
  SELECT r.*, list_filter(coalesce(grades, []), lambda g: g BETWEEN 1 AND 5) AS kept
  FROM scenario_requests r
  WHERE network_id IN (SELECT network_id FROM networks)
    AND horizon_years IN (1, 3, 5) AND budget_eur IS NOT NULL AND NOT isnan(budget_eur) AND budget_eur > 0
    AND (bbox IS NULL OR (len(bbox) = 4
         AND list_count(list_filter(bbox, lambda v: v IS NOT NULL AND NOT isnan(v))) = 4))
    AND coalesce(row_limit >= 0, true)
),
vbox AS (
  SELECT v.*,
    (least(bbox[1], bbox[3]) - n.center_lon) * 111320.0e0 * cos(radians(n.center_lat)) AS x_min,
    (least(bbox[2], bbox[4]) - n.center_lat) * 111320.0e0 AS y_min,
    (greatest(bbox[1], bbox[3]) - n.center_lon) * 111320.0e0 * cos(radians(n.center_lat)) AS x_max,
    (greatest(bbox[2], bbox[4]) - n.center_lat) * 111320.0e0 AS y_max
  FROM valid v JOIN networks n ON n.network_id = v.network_id
),
req_scoped AS (
  SELECT v.request_id, v.horizon_years AS h, e.*
  FROM vbox v JOIN enriched e ON e.network_id = v.network_id
  WHERE (len(v.kept) = 0 OR coalesce(list_contains(v.kept, e.grade_h3), false))
    AND (v.material IS NULL OR v.material = '' OR e.material = v.material)
    AND e.install_year <= coalesce(v.max_install_year, 2100)
    AND (v.bbox IS NULL OR coalesce(e.x1 BETWEEN x_min AND x_max AND e.y1 BETWEEN y_min AND y_max, false)
         OR coalesce(e.x2 BETWEEN x_min AND x_max AND e.y2 BETWEEN y_min AND y_max, false))
)
"""

SCOPE_REPORT_BATCH = ENRICHED + REQUEST_SCOPES + f"""
SELECT v.request_id, v.network_id,
  round_even(coalesce(sum(length_m::DECIMAL(28,10)), 0)::DOUBLE / 1000.0e0, 1) AS km,
  count(s.segment_id)::BIGINT AS n_segments,
  round_even(coalesce(sum(CASE WHEN grade_h3 = 5 THEN length_m::DECIMAL(28,10) END), 0)::DOUBLE / 1000.0e0, 1) AS km_grade5,
  round_even(coalesce(avg(2024 - install_year), 0), 1) AS mean_age,
  round_even(coalesce(sum({mu('score_h3')}), 0), 1) AS expected_failures_h3,
  round_even(coalesce(sum(renewal_cost), 0), 0) AS total_cost
FROM valid v LEFT JOIN req_scoped s ON s.request_id = v.request_id
GROUP BY v.request_id, v.network_id"""

SCENARIO_BATCH = "WITH RECURSIVE " + ENRICHED[len("WITH "):] + REQUEST_SCOPES + f""",
req_priced AS (
  SELECT request_id, segment_id, cost, delta_mu, delta_mu * consequence AS benefit,
         CASE WHEN cost <> 0 THEN delta_mu * consequence / cost END AS ratio, length_m
  FROM (SELECT *, CASE WHEN length_m IS NOT NULL THEN greatest(
          {mu('CASE h WHEN 1 THEN score_h1 WHEN 3 THEN score_h3 ELSE score_h5 END')}
          - 0.02e0 * (length_m / 1000.0e0) * h, 0.0e0) END AS delta_mu,
          {COST} AS cost FROM req_scoped)
),
req_ranking AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ratio DESC, segment_id COLLATE "C") AS rank,
         segment_id, cost, delta_mu, length_m
  FROM req_priced WHERE ratio IS NOT NULL AND benefit > 0
),
req_walk AS (
  SELECT request_id, 0::BIGINT AS rank, budget_eur AS remaining, false AS taken, NULL::VARCHAR AS segment_id,
         NULL::DOUBLE AS cost, NULL::DOUBLE AS delta_mu, NULL::DOUBLE AS length_m
  FROM valid
  UNION ALL
  SELECT w.request_id, r.rank,
    CASE WHEN r.cost <= w.remaining THEN w.remaining - r.cost ELSE w.remaining END,
    r.cost <= w.remaining, r.segment_id, r.cost, r.delta_mu, r.length_m
  FROM req_walk w JOIN req_ranking r ON r.request_id = w.request_id AND r.rank = w.rank + 1
),
req_picks AS (SELECT * FROM req_walk WHERE taken)
SELECT v.request_id, v.network_id, v.horizon_years AS horizon, v.budget_eur AS budget,
  round_even(coalesce(sum(p.cost), 0), 0) AS total_cost, count(p.segment_id)::BIGINT AS n_selected,
  round_even(coalesce(sum(p.length_m), 0) / 1000.0e0, 2) AS km,
  round_even(coalesce(sum(p.delta_mu), 0), 2) AS failures_avoided,
  round_even(1.96e0 * sqrt(coalesce(sum(p.delta_mu), 0)), 2) AS half_width,
  coalesce(list(p.segment_id ORDER BY p.rank) FILTER (WHERE p.segment_id IS NOT NULL), []) AS segment_ids
FROM valid v LEFT JOIN req_picks p ON p.request_id = v.request_id
GROUP BY v.request_id, v.network_id, v.horizon_years, v.budget_eur"""


SCENARIO_PICKS = SCENARIO_BATCH[:SCENARIO_BATCH.index("req_picks AS")] + """req_picks AS (SELECT * FROM req_walk WHERE taken)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rank)::INT AS pick_order,
       segment_id, cost, delta_mu
FROM req_picks"""

REQUEST_RANKED_LISTS = ENRICHED + REQUEST_SCOPES + """,
listed AS (
  SELECT s.request_id, row_number() OVER (PARTITION BY s.request_id
           ORDER BY s.score_h3 DESC NULLS LAST, s.segment_id COLLATE "C")::INT AS rank,
         s.segment_id, s.score_h3, least(coalesce(v.row_limit, 300), 5000) AS row_cap
  FROM req_scoped s JOIN valid v ON v.request_id = s.request_id
)
SELECT request_id, rank, segment_id, score_h3 FROM listed WHERE rank <= row_cap"""

SOURCE_RECONCILIATION = """
WITH inventory AS (SELECT DISTINCT network_id, segment_id FROM pipe_segments),
src AS (
  SELECT 'pipe_failures' AS source, network_id, segment_id FROM pipe_failures
  UNION ALL SELECT 'subscribers', network_id, segment_id FROM subscribers
  UNION ALL SELECT 'risk_scores', network_id, segment_id FROM risk_scores
),
marked AS (
  SELECT source, network_id, (network_id, segment_id) IN (SELECT (network_id, segment_id) FROM inventory) AS here,
         segment_id IN (SELECT segment_id FROM inventory) AS anywhere
  FROM src
),
pairs AS (
  SELECT s.source, i.network_id FROM (SELECT DISTINCT source FROM src) s, (SELECT DISTINCT network_id FROM inventory) i
  UNION SELECT source, network_id FROM src
)
SELECT p.source, p.network_id,
  (SELECT count(*) FROM marked m WHERE m.source = p.source AND m.network_id = p.network_id) AS n_rows,
  (SELECT count(*) FROM marked m WHERE m.source = p.source AND m.network_id = p.network_id AND here) AS n_matched,
  (SELECT count(*) FROM marked m WHERE m.source = p.source AND m.network_id = p.network_id AND NOT here AND anywhere) AS n_other_network,
  (SELECT count(*) FROM marked m WHERE m.source = p.source AND m.network_id = p.network_id AND NOT anywhere) AS n_unknown,
  (SELECT count(*) FROM inventory i WHERE i.network_id = p.network_id) AS n_segments,
  (SELECT count(*) FROM inventory i WHERE i.network_id = p.network_id AND NOT EXISTS (
     SELECT 1 FROM src s WHERE s.source = p.source AND s.network_id = i.network_id AND s.segment_id = i.segment_id)) AS n_without
FROM pairs p"""
