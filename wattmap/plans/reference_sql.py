"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a complete query over the input tables registered as views
under their own names, for the default window 2022-07-01 to 2023-06-30. The
tests run them in DuckDB and compare with the Spark jobs. The statements are
written independently of the Spark plans: brute-force point-in-polygon over
all edges, a calendar cross join for eligibility, and so on.
"""

_LATEST = """
latest_cand AS (
  SELECT meter_id, end_date,
         CASE WHEN regexp_matches(tariff_block, '^[a-zA-Z0-9]')
              THEN regexp_extract(tariff_block, '^[a-zA-Z0-9]+') END AS tariff
  FROM billing_lines
  WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
    AND category_id = '100' AND units = 'KWH' AND reversal_id IS NULL),
latest_newest AS (SELECT meter_id, max(end_date) AS d FROM latest_cand GROUP BY meter_id),
latest_tariff AS (
  SELECT n.meter_id, max(c.tariff) AS tariff
  FROM latest_newest n JOIN latest_cand c ON c.meter_id = n.meter_id AND c.end_date = n.d
  GROUP BY n.meter_id),
meter_class AS (
  SELECT l.meter_id, l.tariff, c.customer_class
  FROM latest_tariff l LEFT JOIN tariff_classes c ON l.tariff IS NOT DISTINCT FROM c.tariff),
current_locations AS (
  SELECT DISTINCT meter_id, lat, lon FROM meter_locations
  WHERE expires_on = DATE '9999-12-31' AND current_flag = 'Y'),
standing_data AS (
  SELECT m.meter_id, m.tariff, m.customer_class, c.lat, c.lon
  FROM meter_class m LEFT JOIN current_locations c ON m.meter_id = c.meter_id)"""


def _within(table: str, label: str, prefix: str, source: str = "current_locations") -> str:
    p = prefix
    return f"""
{p}_pts AS (
  SELECT DISTINCT lon, lat FROM {source}
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
{p}_rings AS (SELECT feature_id, {label} AS area, unnest(rings) AS ring FROM {table} WHERE rings IS NOT NULL),
{p}_idx AS (SELECT feature_id, area, ring, unnest(range(1, len(ring) + 1)) AS i FROM {p}_rings WHERE len(ring) >= 2),
{p}_edges AS (
  SELECT feature_id, area, ring[i].x AS x1, ring[i].y AS y1,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].x AS x2,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].y AS y2
  FROM {p}_idx),
{p}_good AS (
  SELECT * FROM {p}_edges
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
    AND NOT isnan(x1) AND NOT isnan(y1) AND NOT isnan(x2) AND NOT isnan(y2)),
{p}_test AS (
  SELECT pt.lon, pt.lat, e.feature_id, e.area,
         sum(CASE WHEN (e.y1 > pt.lat) <> (e.y2 > pt.lat)
                   AND ((((e.x2 - e.x1) * (pt.lat - e.y1) - (pt.lon - e.x1) * (e.y2 - e.y1)) > 0) = (e.y2 > e.y1))
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or(((e.x2 - e.x1) * (pt.lat - e.y1) - (pt.lon - e.x1) * (e.y2 - e.y1)) = 0
                 AND pt.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND pt.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM {p}_pts pt JOIN {p}_good e ON pt.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  GROUP BY pt.lon, pt.lat, e.feature_id, e.area),
{p}_in AS (SELECT lon, lat, feature_id, area FROM {p}_test WHERE crossings % 2 = 1 AND NOT on_edge),
{p}_within AS (
  SELECT pt.lon, pt.lat, i.feature_id, i.area
  FROM {p}_pts pt LEFT JOIN {p}_in i ON pt.lon = i.lon AND pt.lat = i.lat),
{p}_map AS (
  SELECT s.meter_id, s.customer_class, w.area
  FROM standing_data s LEFT JOIN {p}_within w ON s.lon = w.lon AND s.lat = w.lat)"""


_KWH = """
meter_month_kwh AS (
  SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, meter_id, sum(volume) AS kwh
  FROM billing_lines
  WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
    AND category_id = '100' AND units = 'KWH' AND reversal_id IS NULL
    AND time_block IS NOT NULL AND time_block NOT IN ('PFI', 'GOP', 'GPK')
  GROUP BY 1, 2)"""

_EXPORT = """
calendar AS (
  SELECT CAST(m AS DATE) AS month_start, CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(DATE '2022-07-01', DATE '2023-06-01', INTERVAL 1 MONTH)) AS m)),
solar_eligible AS (
  SELECT DISTINCT c.month_start AS the_month, s.meter_id
  FROM meter_status s, calendar c
  WHERE s.supply_connected = 'TRUE' AND s.solar_installed = 'Yes'
    AND s.valid_from <= c.month_end AND s.valid_to >= c.month_start),
export_readings AS (
  SELECT * FROM interval_readings
  WHERE read_at >= TIMESTAMP '2022-07-01 00:00:00' AND read_at < TIMESTAMP '2023-07-01 00:00:00'
    AND export_wh > 0),
meter_month_export AS (
  SELECT CAST(date_trunc('month', r.read_at) AS DATE) AS the_month, r.meter_id,
         CAST(sum(r.export_wh) / 1000.0 AS DECIMAL(38,3)) AS solar_kwh_export
  FROM export_readings r
  WHERE (CAST(date_trunc('month', r.read_at) AS DATE), r.meter_id) IN (SELECT the_month, meter_id FROM solar_eligible)
  GROUP BY 1, 2)"""


def _consumption(prefix: str, label: str) -> str:
    return f"""
SELECT k.the_month, m.area AS {label}, m.customer_class,
       CAST(coalesce(sum(k.kwh), 0) AS DECIMAL(38,3)) AS kwh, CAST(count(*) AS BIGINT) AS nmi_count
FROM meter_month_kwh k JOIN {prefix}_map m ON k.meter_id = m.meter_id
WHERE m.area IS NOT NULL AND m.customer_class IS NOT NULL
GROUP BY k.the_month, m.area, m.customer_class"""


def _solar(prefix: str, label: str) -> str:
    return f"""
SELECT e.the_month, m.area AS {label},
       CAST(sum(e.solar_kwh_export) AS DECIMAL(38,3)) AS solar_kwh_export, CAST(count(*) AS BIGINT) AS nmi_count
FROM meter_month_export e JOIN {prefix}_map m ON e.meter_id = m.meter_id
WHERE m.area IS NOT NULL
GROUP BY e.the_month, m.area"""


_LGA = _within("lga_boundaries", "lga_name", "lga")
_POA = _within("postcode_boundaries", "poa_code", "poa")

LATEST_TARIFF = f"WITH {_LATEST} SELECT meter_id, tariff FROM latest_tariff"
METER_CLASS = f"WITH {_LATEST} SELECT meter_id, tariff, customer_class FROM meter_class"
CURRENT_LOCATIONS = f"WITH {_LATEST} SELECT meter_id, lat, lon FROM current_locations"
STANDING_DATA = f"WITH {_LATEST} SELECT meter_id, tariff, customer_class, lat, lon FROM standing_data"
LGA_POINTS_WITHIN = (
    f"WITH {_LATEST}, {_LGA} SELECT lon, lat, feature_id, area AS lga_name FROM lga_within"
)
POSTCODE_POINTS_WITHIN = (
    f"WITH {_LATEST}, {_POA} SELECT lon, lat, feature_id, area AS poa_code FROM poa_within"
)
METER_LGA_MAP = f"WITH {_LATEST}, {_LGA} SELECT meter_id, customer_class, area AS lga_name FROM lga_map"
METER_POSTCODE_MAP = (
    f"WITH {_LATEST}, {_POA} SELECT meter_id, customer_class, area AS poa_code FROM poa_map"
)
METER_MONTH_KWH = (
    f"WITH {_KWH} SELECT the_month, meter_id, CAST(kwh AS DECIMAL(28,3)) AS kwh FROM meter_month_kwh"
)
SOLAR_ELIGIBLE = f"WITH {_EXPORT} SELECT the_month, meter_id FROM solar_eligible"
EXPORT_READINGS = f"WITH {_EXPORT} SELECT * FROM export_readings"
ELIGIBLE_READINGS = f"""WITH {_EXPORT}
SELECT r.* FROM export_readings r
WHERE (CAST(date_trunc('month', r.read_at) AS DATE), r.meter_id) IN (SELECT the_month, meter_id FROM solar_eligible)"""
METER_MONTH_EXPORT = f"WITH {_EXPORT} SELECT the_month, meter_id, solar_kwh_export FROM meter_month_export"
LGA_CONSUMPTION_REPORT = f"WITH {_LATEST}, {_LGA}, {_KWH} {_consumption('lga', 'lga_name')}"
POSTCODE_CONSUMPTION_REPORT = f"WITH {_LATEST}, {_POA}, {_KWH} {_consumption('poa', 'poa_code')}"
LGA_SOLAR_REPORT = f"WITH {_LATEST}, {_LGA}, {_EXPORT} {_solar('lga', 'lga_name')}"
POSTCODE_SOLAR_REPORT = f"WITH {_LATEST}, {_POA}, {_EXPORT} {_solar('poa', 'poa_code')}"


_BILLABLE = "category_id = '100' AND units = 'KWH' AND reversal_id IS NULL"
_NOT_FEED_IN = "time_block IS NOT NULL AND time_block NOT IN ('PFI', 'GOP', 'GPK')"
_TARIFF = (
    "CASE WHEN regexp_matches(tariff_block, '^[a-zA-Z0-9]') "
    "THEN regexp_extract(tariff_block, '^[a-zA-Z0-9]+') END"
)
_FINITE = "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"
_MONTH_OF_READ = "CAST(date_trunc('month', read_at) AS DATE)"
_IN_READ_MONTHS = (
    "read_at >= TIMESTAMP '2022-07-01 00:00:00' AND read_at < TIMESTAMP '2023-07-01 00:00:00'"
)

IN_WINDOW_LINES = (
    "SELECT * FROM billing_lines WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'"
)
BILLABLE_LINES = f"SELECT * FROM billing_lines WHERE {_BILLABLE}"
CONSUMPTION_LINES = f"""SELECT * FROM billing_lines
WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AND {_BILLABLE} AND {_NOT_FEED_IN}"""
TARIFF_CODE = f"""SELECT DISTINCT tariff_block, {_TARIFF} AS tariff
FROM billing_lines WHERE tariff_block IS NOT NULL"""


def _pooled(report_sql: str, label: str, measure: str, extra: str) -> str:
    return f"""
rep AS ({report_sql}),
pooled AS (
  SELECT the_month, CASE WHEN nmi_count < 10 OR {label} = 'Other' THEN 'Other' ELSE {label} END AS {label},
         {extra} {measure}, nmi_count FROM rep)
SELECT the_month, {label}, {extra} CAST(sum({measure}) AS DECIMAL(38,3)) AS {measure},
       CAST(sum(nmi_count) AS BIGINT) AS nmi_count, ({label} = 'Other' AND sum(nmi_count) < 10) AS small
FROM pooled GROUP BY the_month, {extra} {label}"""


LGA_CONSUMPTION_POOLED = f"WITH {_LATEST}, {_LGA}, {_KWH}, " + _pooled(
    _consumption("lga", "lga_name"), "lga_name", "kwh", "customer_class,"
)
POSTCODE_CONSUMPTION_POOLED = f"WITH {_LATEST}, {_POA}, {_KWH}, " + _pooled(
    _consumption("poa", "poa_code"), "poa_code", "kwh", "customer_class,"
)
LGA_SOLAR_POOLED = f"WITH {_LATEST}, {_LGA}, {_EXPORT}, " + _pooled(
    _solar("lga", "lga_name"), "lga_name", "solar_kwh_export", ""
)
POSTCODE_SOLAR_POOLED = f"WITH {_LATEST}, {_POA}, {_EXPORT}, " + _pooled(
    _solar("poa", "poa_code"), "poa_code", "solar_kwh_export", ""
)


def _net(prefix: str, within: str, label: str) -> str:
    return f"""WITH {_LATEST}, {within}, {_KWH}, {_EXPORT},
cons AS ({_consumption(prefix, label)}),
sol AS ({_solar(prefix, label)}),
c AS (SELECT the_month, {label}, sum(kwh) AS ck FROM cons GROUP BY ALL)
SELECT coalesce(c.the_month, s.the_month) AS the_month, coalesce(c.{label}, s.{label}) AS {label},
       CAST(coalesce(c.ck, 0) AS DECIMAL(38,3)) AS consumption_kwh,
       CAST(coalesce(s.solar_kwh_export, 0) AS DECIMAL(38,3)) AS export_kwh,
       CAST(coalesce(c.ck, 0) - coalesce(s.solar_kwh_export, 0) AS DECIMAL(38,3)) AS net_kwh
FROM c FULL JOIN sol s ON c.the_month = s.the_month AND c.{label} = s.{label}"""


LGA_NET_ENERGY = _net("lga", _LGA, "lga_name")
POSTCODE_NET_ENERGY = _net("poa", _POA, "poa_code")


def _penetration(prefix: str, within: str, label: str) -> str:
    return f"""WITH {_LATEST}, {within}, {_EXPORT},
billed AS (SELECT DISTINCT meter_id, area FROM {prefix}_map WHERE area IS NOT NULL),
per_area AS (SELECT area, count(*) AS billed_meters FROM billed GROUP BY area),
x AS (SELECT e.the_month, b.area, count(DISTINCT b.meter_id) AS n
      FROM billed b JOIN meter_month_export e ON e.meter_id = b.meter_id GROUP BY ALL)
SELECT c.month_start AS the_month, p.area AS {label}, CAST(p.billed_meters AS BIGINT) AS billed_meters,
       CAST(coalesce(x.n, 0) AS BIGINT) AS exporting_meters,
       CAST(coalesce(x.n, 0) AS DOUBLE) / p.billed_meters AS share
FROM calendar c CROSS JOIN per_area p
LEFT JOIN x ON x.the_month = c.month_start AND x.area = p.area"""


LGA_SOLAR_PENETRATION = _penetration("lga", _LGA, "lga_name")
POSTCODE_SOLAR_PENETRATION = _penetration("poa", _POA, "poa_code")

CLASS_MIX_BY_LGA = f"""WITH {_LATEST}, {_LGA}
SELECT area AS lga_name, customer_class, CAST(count(DISTINCT meter_id) AS BIGINT) AS meters
FROM lga_map WHERE area IS NOT NULL AND customer_class IS NOT NULL GROUP BY ALL"""

METER_DENSITY_BY_LGA = f"""WITH {_LATEST}, {_LGA},
a AS (SELECT lga_name, sum(area_sqkm) AS area_sqkm FROM lga_boundaries WHERE lga_name IS NOT NULL GROUP BY 1),
m AS (SELECT area, count(DISTINCT meter_id) AS n FROM lga_map WHERE area IS NOT NULL GROUP BY 1)
SELECT a.lga_name, CAST(coalesce(m.n, 0) AS BIGINT) AS meters, a.area_sqkm,
       CASE WHEN a.area_sqkm IS NULL OR a.area_sqkm = 0 THEN NULL
            ELSE CAST(coalesce(m.n, 0) AS DOUBLE) / a.area_sqkm END AS density
FROM a LEFT JOIN m ON m.area = a.lga_name"""

UNASSIGNED_METERS = f"""WITH {_LATEST}, {_LGA},
f AS (
  SELECT l.meter_id,
    NOT EXISTS (SELECT 1 FROM meter_class c WHERE c.meter_id = l.meter_id AND c.customer_class IS NOT NULL) AS no_class,
    NOT EXISTS (SELECT 1 FROM current_locations x WHERE x.meter_id = l.meter_id AND {_FINITE.replace("lat", "x.lat").replace("lon", "x.lon")}) AS no_location,
    EXISTS (SELECT 1 FROM current_locations x WHERE x.meter_id = l.meter_id AND {_FINITE.replace("lat", "x.lat").replace("lon", "x.lon")})
      AND NOT EXISTS (SELECT 1 FROM lga_map m WHERE m.meter_id = l.meter_id AND m.area IS NOT NULL) AS no_area
  FROM latest_tariff l)
SELECT * FROM f WHERE no_class OR no_location OR no_area"""

UNMAPPED_TARIFFS = f"""WITH {_LATEST}
SELECT l.tariff, CAST(count(DISTINCT l.meter_id) AS BIGINT) AS meters FROM latest_tariff l
WHERE NOT EXISTS (SELECT 1 FROM meter_class c WHERE c.meter_id = l.meter_id AND c.customer_class IS NOT NULL)
GROUP BY l.tariff"""

LGA_POSTCODE_CONCORDANCE = f"""WITH {_LATEST}, {_LGA}, {_POA}
SELECT a.area AS lga_name, b.area AS poa_code, CAST(count(DISTINCT a.meter_id) AS BIGINT) AS meters
FROM lga_map a JOIN poa_map b ON a.meter_id = b.meter_id
WHERE a.area IS NOT NULL AND b.area IS NOT NULL GROUP BY ALL"""

NEW_SOLAR_CONNECTIONS = f"""WITH {_LATEST}, {_LGA},
cal2 AS (
  SELECT CAST(m AS DATE) AS ms, CAST(last_day(m) AS DATE) AS me
  FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2023-06-01', INTERVAL 1 MONTH)) AS m)),
el AS (
  SELECT s.meter_id, min(c.ms) AS first_month FROM meter_status s JOIN cal2 c
    ON s.valid_from <= c.me AND s.valid_to >= c.ms
  WHERE s.supply_connected = 'TRUE' AND s.solar_installed = 'Yes' GROUP BY s.meter_id)
SELECT e.first_month AS the_month, m.area AS lga_name, CAST(count(DISTINCT e.meter_id) AS BIGINT) AS meters
FROM el e JOIN lga_map m ON m.meter_id = e.meter_id
WHERE m.area IS NOT NULL AND e.first_month BETWEEN DATE '2022-07-01' AND DATE '2023-06-01'
GROUP BY ALL"""

TOP_EXPORTING_METERS = f"""WITH {_LATEST}, {_LGA}, {_EXPORT},
c AS (SELECT DISTINCT e.the_month, m.area, e.meter_id, e.solar_kwh_export
      FROM meter_month_export e JOIN lga_map m ON m.meter_id = e.meter_id WHERE m.area IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY the_month, area ORDER BY solar_kwh_export DESC, meter_id) AS rn FROM c)
SELECT the_month, area AS lga_name, CAST(rn AS INTEGER) AS rank_no, meter_id, solar_kwh_export FROM r WHERE rn <= 10"""

LGA_EXPORT_TIME_PROFILE = f"""WITH {_LATEST}, {_LGA}, {_EXPORT},
er AS (SELECT r.* FROM export_readings r
       WHERE ({_MONTH_OF_READ.replace("read_at", "r.read_at")}, r.meter_id) IN (SELECT the_month, meter_id FROM solar_eligible)),
d AS (SELECT DISTINCT meter_id, area FROM lga_map WHERE area IS NOT NULL)
SELECT {_MONTH_OF_READ.replace("read_at", "r.read_at")} AS the_month, d.area AS lga_name, strftime(r.read_at, '%H:%M') AS slot,
       CAST(sum(r.export_wh) / 1000.0 AS DECIMAL(38,3)) AS export_kwh, CAST(count(DISTINCT r.meter_id) AS BIGINT) AS meters
FROM er r JOIN d ON d.meter_id = r.meter_id GROUP BY ALL"""

CONSUMPTION_BY_TARIFF = f"""SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, {_TARIFF} AS tariff,
       CAST(sum(volume) AS DECIMAL(28,3)) AS kwh, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT meter_id) AS BIGINT) AS meters
FROM billing_lines
WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AND {_BILLABLE} AND {_NOT_FEED_IN}
GROUP BY ALL"""

# Data-quality checks -------------------------------------------------------

DUPLICATE_CURRENT_LOCATIONS = f"""WITH {_LATEST}
SELECT meter_id, CAST(count(*) AS BIGINT) AS locations FROM current_locations
GROUP BY meter_id HAVING count(*) >= 2"""

DUPLICATE_TARIFF_CODES = """SELECT tariff, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT customer_class) AS BIGINT) AS classes
FROM tariff_classes GROUP BY tariff HAVING count(*) >= 2"""

UNPAIRED_REVERSALS = """SELECT * FROM (
  SELECT a.line_id, a.reversal_id,
         CASE WHEN a.reversal_id = a.line_id THEN 'self'
              WHEN b.line_id IS NULL THEN 'missing'
              WHEN b.reversal_id IS DISTINCT FROM a.line_id THEN 'not_mutual' END AS reason
  FROM billing_lines a LEFT JOIN billing_lines b ON b.line_id = a.reversal_id
  WHERE a.reversal_id IS NOT NULL)
WHERE reason IS NOT NULL"""

DUPLICATE_BILLING_LOADS = """SELECT line_id, kept_line_id FROM (
  SELECT line_id, min(line_id) OVER (PARTITION BY invoice_id, meter_id, start_date, end_date, volume, units,
         category_id, time_block, tariff_block, reversal_id, created_at) AS kept_line_id
  FROM billing_lines)
WHERE line_id <> kept_line_id"""

UNDECLARED_SOLAR_EXPORTERS = f"""WITH {_EXPORT}
SELECT {_MONTH_OF_READ} AS the_month, meter_id,
       CAST(sum(export_wh) / 1000.0 AS DECIMAL(38,3)) AS export_kwh, CAST(count(*) AS BIGINT) AS readings
FROM export_readings r
WHERE NOT EXISTS (SELECT 1 FROM solar_eligible e
                  WHERE e.meter_id = r.meter_id AND e.the_month = {_MONTH_OF_READ.replace("read_at", "r.read_at")})
GROUP BY 1, 2"""

OVERLAPPING_STATUS_RANGES = """WITH r AS (
  SELECT row_number() OVER () AS rid, meter_id, valid_from AS s, coalesce(valid_to, DATE '9999-12-31') AS e
  FROM meter_status WHERE valid_from IS NOT NULL),
n AS (SELECT meter_id, count(*) AS n_rows FROM r GROUP BY meter_id),
p AS (SELECT a.meter_id, count(*) AS overlaps FROM r a JOIN r b
        ON a.meter_id = b.meter_id AND a.rid < b.rid AND a.s <= b.e AND b.s <= a.e
      GROUP BY a.meter_id)
SELECT n.meter_id, CAST(n.n_rows AS BIGINT) AS n_rows, CAST(p.overlaps AS BIGINT) AS overlaps
FROM n JOIN p ON n.meter_id = p.meter_id"""

STATUS_TIMELINE = """WITH r AS (
  SELECT meter_id, supply_connected, solar_installed, valid_from,
         coalesce(valid_to, DATE '9999-12-31') AS valid_to
  FROM meter_status WHERE valid_from IS NOT NULL),
o AS (
  SELECT *, max(valid_to) OVER (PARTITION BY meter_id, supply_connected, solar_installed
                                ORDER BY valid_from, valid_to
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM r),
g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR valid_from > prev_end + 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY meter_id, supply_connected, solar_installed
                  ORDER BY valid_from, valid_to ROWS UNBOUNDED PRECEDING) AS island
  FROM o)
SELECT meter_id, supply_connected, solar_installed, min(valid_from) AS valid_from, max(valid_to) AS valid_to
FROM g GROUP BY meter_id, supply_connected, solar_installed, island"""


def _validation(layer: str, table: str) -> str:
    return f"""SELECT '{layer}' AS layer, feature_id, rings IS NULL AS null_shape,
  CAST(coalesce(len(rings), 0) AS BIGINT) AS rings,
  CAST(coalesce((SELECT sum(len(r)) FROM unnest(rings) u(r)), 0) AS BIGINT) AS vertices,
  CAST(coalesce((SELECT count(*) FROM unnest(rings) u(r) WHERE len(r) > 0 AND r[1] IS DISTINCT FROM r[len(r)]), 0) AS BIGINT) AS open_rings,
  CAST(coalesce((SELECT count(*) FROM unnest(rings) u(r) WHERE r IS NULL OR len(r) < 4), 0) AS BIGINT) AS short_rings,
  CAST(coalesce((SELECT count(*) FROM unnest(rings) u(r), unnest(r) v(p)
                 WHERE p IS NULL OR p.x IS NULL OR p.y IS NULL OR isnan(p.x) OR isnan(p.y)), 0) AS BIGINT) AS null_vertices
FROM {table}"""


BOUNDARY_VALIDATION = (
    _validation("lga", "lga_boundaries") + "\nUNION ALL\n" + _validation("postcode", "postcode_boundaries")
)

LOCATION_AS_OF = """SELECT DISTINCT meter_id, substation_id, lat, lon FROM meter_locations
WHERE effective_from <= DATE '2023-06-30' AND expires_on >= DATE '2023-06-30'"""

SHARED_POINTS = f"""WITH {_LATEST}
SELECT lon, lat, CAST(count(DISTINCT meter_id) AS BIGINT) AS meters
FROM current_locations WHERE {_FINITE} GROUP BY lon, lat"""

METER_LOCATION_MOVES = f"""WITH {_LATEST},
all_locs AS (SELECT * FROM meter_locations WHERE {_FINITE}),
{_within("lga_boundaries", "lga_name", "mv", "all_locs")}
SELECT l.meter_id, CAST(count(DISTINCT (l.effective_from, l.lat, l.lon)) AS BIGINT) AS versions,
       CAST(count(DISTINCT w.area) AS BIGINT) AS lgas
FROM all_locs l JOIN mv_within w ON l.lon = w.lon AND l.lat = w.lat
GROUP BY l.meter_id HAVING count(DISTINCT w.area) >= 2"""

SUBSTATION_LGA_SPREAD = f"""WITH {_LATEST},
cur_rows AS (SELECT * FROM meter_locations WHERE expires_on = DATE '9999-12-31' AND current_flag = 'Y'),
{_within("lga_boundaries", "lga_name", "ss", "cur_rows")}
SELECT c.substation_id, CAST(count(DISTINCT c.meter_id) AS BIGINT) AS meters,
       CAST(count(DISTINCT w.area) AS BIGINT) AS lgas
FROM cur_rows c LEFT JOIN ss_within w ON c.lon = w.lon AND c.lat = w.lat
GROUP BY c.substation_id HAVING count(DISTINCT w.area) >= 2"""

CONFLICTING_READINGS = """SELECT meter_id, element, read_at,
       CAST(count(DISTINCT (export_wh, import_wh)) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS deliveries, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM interval_readings GROUP BY meter_id, element, read_at
HAVING count(DISTINCT (export_wh, import_wh)) >= 2"""

TARIFF_HISTORY = f"""WITH c AS (
  SELECT meter_id, CAST(date_trunc('month', end_date) AS DATE) AS the_month, end_date, {_TARIFF} AS tariff
  FROM billing_lines WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AND {_BILLABLE}),
n AS (SELECT meter_id, the_month, max(end_date) AS d FROM c GROUP BY ALL),
t AS (SELECT n.meter_id, n.the_month, max(c.tariff) AS tariff FROM n JOIN c
        ON c.meter_id = n.meter_id AND c.the_month = n.the_month AND c.end_date = n.d GROUP BY ALL)
SELECT meter_id, the_month, tariff,
       CASE WHEN lag(the_month) OVER w IS NULL THEN NULL
            ELSE lag(tariff) OVER w IS DISTINCT FROM tariff END AS changed
FROM t WINDOW w AS (PARTITION BY meter_id ORDER BY the_month)"""

BILLING_NET_RECONCILIATION = f"""SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, meter_id,
       CAST(sum(volume) AS DECIMAL(28,3)) AS net_kwh,
       CAST(sum(volume) FILTER (WHERE reversal_id IS NULL) AS DECIMAL(28,3)) AS billable_kwh,
       CAST(count(*) FILTER (WHERE reversal_id IS NOT NULL) AS BIGINT) AS reversed_lines
FROM billing_lines
WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
  AND category_id = '100' AND units = 'KWH' AND {_NOT_FEED_IN}
GROUP BY 1, 2"""

LATE_BILLING_LINES = """SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) - end_date > 30) AS BIGINT) AS late_lines,
       CAST(max(CAST(timezone('UTC', created_at) AS DATE) - end_date) AS INTEGER) AS max_delay_days
FROM billing_lines WHERE end_date IS NOT NULL GROUP BY 1"""

FEED_IN_RECONCILIATION = f"""WITH {_EXPORT},
b AS (SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, meter_id, sum(volume) AS billed
      FROM billing_lines
      WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AND {_BILLABLE}
        AND time_block IN ('PFI', 'GOP', 'GPK')
      GROUP BY 1, 2),
m AS (SELECT {_MONTH_OF_READ} AS the_month, meter_id, sum(export_wh) AS wh FROM export_readings GROUP BY 1, 2)
SELECT coalesce(b.the_month, m.the_month) AS the_month, coalesce(b.meter_id, m.meter_id) AS meter_id,
       CAST(coalesce(b.billed, 0) AS DECIMAL(38,3)) AS billed_kwh,
       CAST(coalesce(m.wh, 0) / 1000.0 AS DECIMAL(38,3)) AS metered_kwh
FROM b FULL JOIN m ON b.the_month = m.the_month AND b.meter_id = m.meter_id"""

METER_MONTH_ENERGY_BALANCE = f"""SELECT {_MONTH_OF_READ} AS the_month, meter_id,
       CAST(coalesce(sum(import_wh) FILTER (WHERE import_wh >= 0), 0) / 1000.0 AS DECIMAL(38,3)) AS import_kwh,
       CAST(coalesce(sum(export_wh) FILTER (WHERE export_wh >= 0), 0) / 1000.0 AS DECIMAL(38,3)) AS export_kwh,
       CAST(count(*) FILTER (WHERE import_wh IS NULL OR export_wh IS NULL OR import_wh < 0 OR export_wh < 0) AS BIGINT)
         AS bad_values
FROM interval_readings WHERE {_IN_READ_MONTHS} GROUP BY 1, 2"""

METER_DAILY_EXPORT = """SELECT meter_id, CAST(read_at AS DATE) AS read_date, CAST(sum(export_wh) AS BIGINT) AS export_wh,
       CAST(count(*) AS BIGINT) AS readings
FROM interval_readings WHERE export_wh > 0 GROUP BY 1, 2"""

READING_QUALITY_SUMMARY = f"""SELECT {_MONTH_OF_READ} AS the_month, quality, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT meter_id) AS BIGINT) AS meters,
       CAST(count(*) FILTER (WHERE export_wh IS NULL) AS BIGINT) AS null_exports,
       CAST(coalesce(sum(export_wh), 0) AS BIGINT) AS export_wh
FROM interval_readings GROUP BY 1, 2"""

READINGS_COMPLETENESS = """SELECT meter_id, element, CAST(read_at AS DATE) AS read_date,
       CAST(count(DISTINCT read_at) AS BIGINT) AS intervals, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count(DISTINCT read_at) AS BIGINT) AS repeats
FROM interval_readings GROUP BY 1, 2, 3"""

SUBSTATION_SOLAR_EXPORT = f"""WITH {_EXPORT},
subs AS (SELECT DISTINCT meter_id, substation_id FROM meter_locations
         WHERE expires_on = DATE '9999-12-31' AND current_flag = 'Y')
SELECT e.the_month, s.substation_id, CAST(sum(e.solar_kwh_export) AS DECIMAL(38,3)) AS solar_kwh_export,
       CAST(count(*) AS BIGINT) AS meters
FROM meter_month_export e JOIN subs s ON s.meter_id = e.meter_id GROUP BY ALL"""

_MONTHLY_TARIFF = f"""
c AS (
  SELECT meter_id, CAST(date_trunc('month', end_date) AS DATE) AS the_month, end_date, {_TARIFF} AS tariff
  FROM billing_lines WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AND {_BILLABLE}),
n AS (SELECT meter_id, the_month, max(end_date) AS d FROM c GROUP BY ALL),
t AS (SELECT n.meter_id, n.the_month, max(c.tariff) AS tariff FROM n JOIN c
        ON c.meter_id = n.meter_id AND c.the_month = n.the_month AND c.end_date = n.d GROUP BY ALL)"""

CONSUMPTION_BY_MONTHLY_CLASS = f"""WITH {_KWH}, {_MONTHLY_TARIFF}
SELECT k.the_month, l.customer_class, CAST(coalesce(sum(k.kwh), 0) AS DECIMAL(38,3)) AS kwh,
       CAST(count(*) AS BIGINT) AS nmi_count
FROM meter_month_kwh k JOIN t ON t.meter_id = k.meter_id AND t.the_month = k.the_month
JOIN tariff_classes l ON l.tariff IS NOT DISTINCT FROM t.tariff
WHERE l.customer_class IS NOT NULL
GROUP BY ALL"""

# Landed tables, restartable jobs and streams -------------------------------

INGEST_BILLING_LINES = """SELECT *, CAST(date_trunc('month', end_date) AS DATE) AS the_month FROM billing_lines
WHERE line_id IS NOT NULL AND meter_id IS NOT NULL AND end_date IS NOT NULL
  AND (start_date IS NULL OR start_date <= end_date)"""

INGEST_INTERVAL_READINGS = """SELECT *, CAST(read_at AS DATE) AS read_date FROM interval_readings
WHERE meter_id IS NOT NULL AND element IS NOT NULL AND read_at IS NOT NULL
  AND (export_wh IS NULL OR export_wh >= 0) AND (import_wh IS NULL OR import_wh >= 0)"""

INGEST_METER_STATUS = """SELECT * FROM meter_status
WHERE meter_id IS NOT NULL AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)"""

INGEST_METER_LOCATIONS = """SELECT * FROM meter_locations
WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"""

INGEST_TARIFF_CLASSES = "SELECT tariff, customer_class FROM tariff_classes"

MONTHLY_SCAN_BILLING = """SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, line_id, meter_id, end_date,
       volume, units, category_id, time_block, tariff_block, reversal_id
FROM billing_lines WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'"""

NEWEST_READING_VERSIONS = """SELECT meter_id, element, read_at, export_wh, import_wh, quality, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, element, read_at
      ORDER BY loaded_at DESC, export_wh DESC NULLS LAST, import_wh DESC NULLS LAST, quality DESC NULLS LAST) AS rn
  FROM interval_readings)
WHERE rn = 1"""

EXPORT_BY_METER_MONTH_ALL_METERS = f"""SELECT {_MONTH_OF_READ} AS the_month, meter_id,
       CAST(sum(export_wh) / 1000.0 AS DECIMAL(38,3)) AS export_kwh, CAST(count(*) AS BIGINT) AS readings
FROM interval_readings WHERE export_wh > 0 GROUP BY 1, 2"""

LATE_READINGS_BY_MONTH = f"""WITH r AS (
  SELECT read_at, epoch_us(loaded_at) - epoch_us(CAST(read_at AS TIMESTAMP)) AS d FROM interval_readings)
SELECT {_MONTH_OF_READ} AS the_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE d > 7 * 86400000000) AS BIGINT) AS late_rows,
       CAST(max(trunc(d / 3600000000.0)) AS BIGINT) AS max_delay_hours
FROM r GROUP BY 1"""

DISTINCT_READINGS = "SELECT DISTINCT * FROM interval_readings"


def _run_rows(prefix: str, within: str, label: str) -> str:
    return f"""WITH {_LATEST}, {within}, {_KWH}, {_EXPORT},
cons AS ({_consumption(prefix, label)}),
sol AS ({_solar(prefix, label)})
SELECT 'consumption' AS report, the_month, {label}, customer_class, kwh AS energy_kwh, nmi_count FROM cons
UNION ALL
SELECT 'solar' AS report, the_month, {label}, CAST(NULL AS VARCHAR) AS customer_class,
       solar_kwh_export AS energy_kwh, nmi_count FROM sol"""


LGA_REPORT_ROWS = _run_rows("lga", _LGA, "lga_name")
POSTCODE_REPORT_ROWS = _run_rows("poa", _POA, "poa_code")
ALL_REPORT_ROWS = f"""WITH lga_rows AS ({LGA_REPORT_ROWS}), poa_rows AS ({POSTCODE_REPORT_ROWS})
SELECT 'lga' AS layer, report, the_month, lga_name AS area, customer_class, energy_kwh, nmi_count FROM lga_rows
UNION ALL
SELECT 'postcode' AS layer, report, the_month, poa_code AS area, customer_class, energy_kwh, nmi_count FROM poa_rows"""

LGA_CONSUMPTION_BY_MONTHLY_CLASS = f"""WITH {_LATEST}, {_LGA}, {_KWH}, {_MONTHLY_TARIFF},
areas AS (SELECT c.meter_id, w.area FROM current_locations c JOIN lga_within w ON c.lon = w.lon AND c.lat = w.lat
          WHERE w.area IS NOT NULL)
SELECT k.the_month, a.area AS lga_name, l.customer_class, CAST(coalesce(sum(k.kwh), 0) AS DECIMAL(38,3)) AS kwh,
       CAST(count(*) AS BIGINT) AS nmi_count
FROM meter_month_kwh k JOIN t ON t.meter_id = k.meter_id AND t.the_month = k.the_month
JOIN tariff_classes l ON l.tariff IS NOT DISTINCT FROM t.tariff
JOIN areas a ON a.meter_id = k.meter_id
WHERE l.customer_class IS NOT NULL
GROUP BY ALL"""

LGA_SOLAR_EXPORT_SHARE = f"""WITH net AS ({LGA_NET_ENERGY})
SELECT the_month, lga_name, consumption_kwh, export_kwh,
       CASE WHEN consumption_kwh <> 0 THEN CAST(export_kwh AS DOUBLE) / CAST(consumption_kwh AS DOUBLE) END AS export_share
FROM net"""

# Each line as one row per day; parts are whole thousandths, halves away from zero.
LGA_USAGE_CUTOFF = f"""WITH {_LATEST}, {_LGA},
l AS (SELECT line_id, meter_id, end_date, CAST(coalesce(volume, 0) * 1000 AS HUGEINT) AS v,
             CASE WHEN start_date <= end_date THEN start_date ELSE end_date END AS begin_date
      FROM billing_lines WHERE {_BILLABLE} AND {_NOT_FEED_IN}),
d AS (SELECT *, unnest(generate_series(begin_date, end_date, INTERVAL 1 DAY)) AS day FROM l),
n AS (SELECT line_id, meter_id, end_date, v, count(*) AS n, count(*) FILTER (day < DATE '2022-07-01') AS n_before,
             count(*) FILTER (day BETWEEN DATE '2022-07-01' AND DATE '2023-06-30') AS n_in
      FROM d GROUP BY ALL),
p AS (SELECT *, end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AS ends_in,
             sign(v) * ((2 * abs(v) * n_before + n) // (2 * n)) AS before, sign(v) * ((2 * abs(v) * n_in + n) // (2 * n)) AS inside
      FROM n)
SELECT m.area AS lga_name, m.customer_class,
       CAST(coalesce(sum(v) FILTER (ends_in), 0) / 1000.0 AS DECIMAL(38,3)) AS reported_kwh,
       CAST(coalesce(sum(before) FILTER (ends_in), 0) / 1000.0 AS DECIMAL(38,3)) AS carried_in_kwh,
       CAST(coalesce(sum(inside) FILTER (NOT ends_in), 0) / 1000.0 AS DECIMAL(38,3)) AS carried_out_kwh,
       CAST((coalesce(sum(v) FILTER (ends_in), 0) - coalesce(sum(before) FILTER (ends_in), 0)
             + coalesce(sum(inside) FILTER (NOT ends_in), 0)) / 1000.0 AS DECIMAL(38,3)) AS used_kwh
FROM p JOIN lga_map m ON m.meter_id = p.meter_id
WHERE (ends_in OR n_in > 0) AND m.area IS NOT NULL AND m.customer_class IS NOT NULL
GROUP BY m.area, m.customer_class"""

OVERLAP_DISCLOSURE_CHECK = f"""WITH {_LATEST}, {_LGA}, {_POA}, {_KWH}, {_EXPORT},
maps AS (SELECT 'lga' AS layer, * FROM lga_map UNION ALL SELECT 'postcode', * FROM poa_map),
counted AS (
  SELECT layer, 'consumption' AS report, the_month, area, customer_class, k.meter_id, kwh
  FROM meter_month_kwh k JOIN maps m ON k.meter_id = m.meter_id WHERE area IS NOT NULL AND customer_class IS NOT NULL
  UNION ALL
  SELECT layer, 'solar', the_month, area, NULL, e.meter_id, solar_kwh_export
  FROM meter_month_export e JOIN maps m ON e.meter_id = m.meter_id WHERE area IS NOT NULL),
published AS (
  SELECT layer, report, the_month, area, customer_class, list(DISTINCT meter_id) AS meters
  FROM counted GROUP BY ALL HAVING count(*) >= 10 AND area <> 'Other'),
inner_rows AS (
  SELECT o.*, i.meters AS inner_meters
  FROM published o JOIN published i ON o.layer <> i.layer AND o.report = i.report AND o.the_month = i.the_month
    AND o.customer_class IS NOT DISTINCT FROM i.customer_class AND list_has_all(o.meters, i.meters)),
rests AS (
  SELECT layer, report, the_month, area, customer_class, count(*) AS inner_areas,
         list_filter(any_value(meters), lambda m: NOT list_contains(flatten(list(inner_meters)), m)) AS rest
  FROM inner_rows GROUP BY ALL)
SELECT r.layer, r.report, r.the_month, r.area, r.customer_class, CAST(inner_areas AS BIGINT) AS inner_areas,
       CAST(len(rest) AS BIGINT) AS rest_meters,
       CAST(coalesce((SELECT sum(x.kwh) FROM (SELECT DISTINCT report, the_month, meter_id, kwh FROM counted) x
                      WHERE x.report = r.report AND x.the_month = r.the_month AND list_contains(r.rest, x.meter_id)), 0)
            AS DECIMAL(38,3)) AS rest_kwh
FROM rests r WHERE len(rest) BETWEEN 1 AND 9"""

# Every expected interval looks at all valid readings of its time of day.
COMPLETED_READINGS = f"""WITH c AS ({NEWEST_READING_VERSIONS}),
r AS (SELECT *, CAST(read_at - INTERVAL 1 MICROSECOND AS DATE) AS day,
             coalesce(export_wh >= 0 AND import_wh >= 0, FALSE) AS valid FROM c),
lengths AS (
  SELECT meter_id, max(interval_minutes) AS minutes FROM meter_intervals GROUP BY meter_id
  HAVING count(DISTINCT interval_minutes) = 1 AND max(interval_minutes) > 0 AND 1440 % greatest(max(interval_minutes), 1) = 0),
days AS (SELECT DISTINCT meter_id, element, day, minutes FROM r JOIN lengths USING (meter_id)),
expected AS (
  SELECT meter_id, element, day, CAST(day AS TIMESTAMP) + to_minutes(minutes * i) AS read_at
  FROM (SELECT *, unnest(generate_series(1, 1440 // minutes)) AS i FROM days)),
gaps AS (SELECT * FROM expected e WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.valid AND r.meter_id = e.meter_id AND r.element = e.element AND r.read_at = e.read_at)),
near AS (
  SELECT g.meter_id, g.element, g.read_at, v.export_wh, v.import_wh, v.read_at AS source_read_at,
         row_number() OVER (PARTITION BY g.meter_id, g.element, g.read_at ORDER BY abs(v.day - g.day) NULLS LAST, v.day) AS i
  FROM gaps g LEFT JOIN r v ON v.valid AND v.meter_id = g.meter_id AND v.element = g.element
    AND v.read_at - CAST(v.day AS TIMESTAMP) = g.read_at - CAST(g.day AS TIMESTAMP))
SELECT meter_id, element, read_at, export_wh, import_wh, FALSE AS estimated, CAST(NULL AS TIMESTAMP) AS source_read_at
FROM r WHERE valid
UNION ALL SELECT meter_id, element, read_at, export_wh, import_wh, TRUE, source_read_at FROM near WHERE i = 1"""

_SAME = "upper(trim({c}, ' ')) AS {c}"
_same = lambda *columns: ", ".join(_SAME.format(c=c) for c in columns)

# The repaired tables take the place of the given ones in the shared statements.
CLEANED_REPORT_ROWS = f"""WITH today AS ({ALL_REPORT_ROWS}),
lines AS (SELECT * REPLACE ({_same('meter_id', 'units', 'category_id', 'time_block', 'tariff_block')}) FROM main.billing_lines),
billing_lines AS (
  SELECT any_value(invoice_id) AS invoice_id, meter_id, end_date, volume, units, category_id, time_block, tariff_block, reversal_id
  FROM lines GROUP BY lines.invoice_id, meter_id, start_date, end_date, volume, units, category_id, time_block, tariff_block,
                      reversal_id, created_at),
interval_readings AS (
  SELECT meter_id, read_at, export_wh FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, element, read_at
      ORDER BY loaded_at DESC, export_wh DESC NULLS LAST, import_wh DESC NULLS LAST, quality DESC NULLS LAST) AS i
    FROM (SELECT * REPLACE ({_same('meter_id', 'element', 'quality')}) FROM main.interval_readings)) WHERE i = 1),
tariff_classes AS (SELECT upper(trim(tariff, ' ')) AS tariff, min(trim(customer_class, ' ')) AS customer_class FROM main.tariff_classes GROUP BY 1),
meter_status AS (
  SELECT * REPLACE ({_same('meter_id', 'supply_connected')}, replace(upper(trim(solar_installed, ' ')), 'YES', 'Yes') AS solar_installed)
  FROM main.meter_status),
meter_locations AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY effective_from DESC, lat DESC, lon DESC) AS i
    FROM (SELECT * REPLACE ({_same('meter_id', 'current_flag')}) FROM main.meter_locations)
    WHERE expires_on = DATE '9999-12-31' AND current_flag = 'Y' AND {_FINITE}) WHERE i = 1),
{_LATEST}, {_LGA}, {_POA}, {_KWH}, {_EXPORT},
placed AS (
  SELECT 'lga' AS layer, lon, lat, arg_min(area, feature_id) AS area FROM lga_in GROUP BY lon, lat
  UNION ALL SELECT 'postcode', lon, lat, arg_min(area, feature_id) FROM poa_in GROUP BY lon, lat),
meters AS (SELECT layer, meter_id, customer_class, area FROM standing_data JOIN placed USING (lon, lat)),
corrected AS (
  SELECT layer, 'consumption' AS report, the_month, area, customer_class, coalesce(sum(kwh), 0) AS kwh, count(DISTINCT meter_id) AS n
  FROM meter_month_kwh JOIN meters USING (meter_id) WHERE customer_class IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT layer, 'solar', the_month, area, NULL, sum(solar_kwh_export), count(DISTINCT meter_id)
  FROM meter_month_export JOIN meters USING (meter_id) GROUP BY layer, the_month, area)
SELECT coalesce(t.layer, c.layer) AS layer, coalesce(t.report, c.report) AS report, coalesce(t.the_month, c.the_month) AS the_month,
       coalesce(t.area, c.area) AS area, coalesce(t.customer_class, c.customer_class) AS customer_class,
       CAST(coalesce(energy_kwh, 0) AS DECIMAL(38,3)) AS reported_kwh, CAST(coalesce(kwh, 0) AS DECIMAL(38,3)) AS corrected_kwh,
       CAST(coalesce(nmi_count, 0) AS BIGINT) AS reported_count, CAST(coalesce(n, 0) AS BIGINT) AS corrected_count
FROM today t FULL JOIN corrected c ON t.layer = c.layer AND t.report = c.report AND t.the_month = c.the_month AND t.area = c.area
  AND t.customer_class IS NOT DISTINCT FROM c.customer_class"""
