"""Reference SQL (DuckDB dialect) for the named queries, used to test them.

Each constant is a complete DuckDB statement over views named like the landed
tables (``power_readings`` ...). They restate the same rules independently of
the Spark code: text shapes are checked with full-match patterns, numbers and
times are cast with ``try_cast``, and winners are picked with ``arg_max``.
"""

from __future__ import annotations

# -- shared expressions ----------------------------------------------------------
_DAY_FIRST_TS = r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}"
_ISO_TS = r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?"
_NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan|inf|infinity)\s*$"


def _ts(c: str) -> str:
    iso = _ISO_TS
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_DAY_FIRST_TS}') THEN try_strptime({c}, '%d/%m/%Y %H:%M') "
        f"WHEN regexp_full_match({c}, '{iso}') THEN "
        f"try_cast(regexp_extract({c}, '{iso}', 1) || ' ' || regexp_extract({c}, '{iso}', 2) || "
        f"coalesce(nullif(regexp_extract({c}, '{iso}', 3), ''), ':00') || "
        f"coalesce(nullif(regexp_extract({c}, '{iso}', 5), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
    )


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(substr({c}, 1, 10) AS DATE) END)"
    )


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{_NUMBER}', 'i') THEN try_cast(trim({c}, ' \t\n\r') AS DOUBLE) END)"


def _rng(c: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {c} IS NOT NULL THEN NOT isnan({c}) AND {c} >= {lo} AND {c} <= {hi} END)"


def _reasons(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {flag} = false THEN '{msg}' END" for flag, msg in pairs)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _valid(flags: list[str]) -> str:
    return " AND ".join(f"coalesce({f}, true)" for f in flags)


_COMMON = [("_q_uid_ok", "UID is null"), ("_q_sid_ok", "sensor_id is null"), ("_q_ts_ok", "timestamp parse failed")]
_FEED_RULES = {
    "power": [("_q_status_ok", "status not in ON/OFF")],
    "speed": [("_q_hz_ok", "hertz not numeric"), ("_q_hz_rng", "hertz out of range (0-500)")],
    "temp": [("_q_deg_ok", "degrees not numeric"), ("_q_unit_ok", "unit not in C/F"),
             ("_q_deg_rng", "degrees out of range (-50..300)")],
    "vibration": [("_q_acc_ok", "acceleration not numeric"), ("_q_vel_ok", "velocity not numeric"),
                  ("_q_p2p_ok", "peak_to_peak not numeric"), ("_q_acc_rng", "acceleration out of range (0-100)"),
                  ("_q_vel_rng", "velocity out of range (0-100)"), ("_q_p2p_rng", "peak_to_peak out of range (0-1000)")],
}


def _typed(feed: str) -> str:
    """Typed readings of one feed (parsed values, landed text kept as *_text)."""
    t = _ts("timestamp")
    if feed == "power":
        extra = "status"
    elif feed == "speed":
        extra = f"{_num('hertz')} AS hertz"
    elif feed == "temp":
        extra = (f"{_num('degrees')} AS degrees, unit")
    else:
        extra = f"{_num('acceleration')} AS acceleration, {_num('velocity')} AS velocity, " \
                f"{_num('peak_to_peak')} AS peak_to_peak, firmware"
    return (f"SELECT UID, sensor_id, {t} AS \"timestamp\", {extra}, timestamp AS timestamp_text, "
            f"_ingest_ts, _ingest_date, _source_file FROM {feed}_readings")


def _flags(feed: str) -> str:
    common = "UID IS NOT NULL AS _q_uid_ok, sensor_id IS NOT NULL AS _q_sid_ok, \"timestamp\" IS NOT NULL AS _q_ts_ok"
    if feed == "power":
        f = "coalesce(status IN ('ON', 'OFF'), false) AS _q_status_ok"
    elif feed == "speed":
        f = f"hertz IS NOT NULL AS _q_hz_ok, {_rng('hertz', 0, 500)} AS _q_hz_rng"
    elif feed == "temp":
        f = (f"degrees IS NOT NULL AS _q_deg_ok, coalesce(unit IN ('C', 'F'), false) AS _q_unit_ok, "
             f"{_rng('degrees', -50, 300)} AS _q_deg_rng, "
             f"CASE WHEN unit = 'C' THEN degrees WHEN unit = 'F' THEN (degrees - 32) * 5 / 9 END AS degrees_c")
    else:
        f = (f"acceleration IS NOT NULL AS _q_acc_ok, velocity IS NOT NULL AS _q_vel_ok, "
             f"peak_to_peak IS NOT NULL AS _q_p2p_ok, {_rng('acceleration', 0, 100)} AS _q_acc_rng, "
             f"{_rng('velocity', 0, 100)} AS _q_vel_rng, {_rng('peak_to_peak', 0, 1000)} AS _q_p2p_rng")
    rules = _COMMON + _FEED_RULES[feed]
    return (f"SELECT *, {_reasons(rules)} AS _quarantine_reason, {_valid([r for r, _ in rules])} AS _is_valid "
            f"FROM (SELECT *, {common}, {f} FROM ({_typed(feed)}))")


_VALIDATION_COLUMNS = {
    "power": "UID, sensor_id, \"timestamp\", status, _q_uid_ok, _q_sid_ok, _q_ts_ok, _q_status_ok",
    "speed": "UID, sensor_id, \"timestamp\", hertz, _q_uid_ok, _q_sid_ok, _q_ts_ok, _q_hz_ok, _q_hz_rng",
    "temp": "UID, sensor_id, \"timestamp\", degrees, unit, degrees_c, _q_uid_ok, _q_sid_ok, _q_ts_ok, _q_deg_ok, "
            "_q_unit_ok, _q_deg_rng",
    "vibration": "UID, sensor_id, \"timestamp\", acceleration, velocity, peak_to_peak, firmware, _q_uid_ok, "
                 "_q_sid_ok, _q_ts_ok, _q_acc_ok, _q_vel_ok, _q_p2p_ok, _q_acc_rng, _q_vel_rng, _q_p2p_rng",
}


def _validation(feed: str) -> str:
    return (f"SELECT {_VALIDATION_COLUMNS[feed]}, _quarantine_reason, _is_valid, _ingest_date, _source_file "
            f"FROM ({_flags(feed)})")


POWER_READINGS_VALIDATION_SQL = _validation("power")
SPEED_READINGS_VALIDATION_SQL = _validation("speed")
TEMP_READINGS_VALIDATION_SQL = _validation("temp")
VIBRATION_READINGS_VALIDATION_SQL = _validation("vibration")



def _levels(c: str) -> str:
    names = ["enterprise", "site", "area", "machine", "component"]
    return ", ".join(f"string_split({c}, '/')[{i + 1}] AS uns_{n}" for i, n in enumerate(names))


_BRONZE_REGISTRIES = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, UID, Path, {_date('installation_date')} AS installation_date, sensor_id, name, "
    f"{_levels('Path')}, _ingest_date, _source_file FROM {f}_components"
    for f in ("power", "speed", "temp", "vibration"))

BRONZE_REGISTRIES_SQL = _BRONZE_REGISTRIES

# Winner per key: latest date (NULL lowest), then largest UID (NULL lowest).
_ORDER = "(installation_date IS NOT NULL, installation_date, UID IS NOT NULL, UID)"
# Rows tied on both are told apart by their remaining fields, NULL lowest, so results are deterministic.
_ORDER_LOOKUP = "(installation_date IS NOT NULL, installation_date, UID IS NOT NULL, UID, Path)"
_ORDER_DIM = ("(installation_date IS NOT NULL, installation_date, UID IS NOT NULL, UID, "
              "sensor_id IS NOT NULL, sensor_id, name IS NOT NULL, name)")

SENSOR_LOOKUP_MAP_SQL = f"""
SELECT feed, sensor_id, sha256(w.Path) AS component_key, w.Path AS Path, w.installation_date AS installation_date
FROM (SELECT feed, sensor_id, arg_max({{'Path': Path, 'installation_date': installation_date}}, {_ORDER_LOOKUP}) AS w
      FROM ({_BRONZE_REGISTRIES}) WHERE sensor_id IS NOT NULL AND Path IS NOT NULL GROUP BY feed, sensor_id)
"""


def _dim_body() -> str:
    picks = ", ".join(
        f"arg_max({{'sensor_id': sensor_id, 'installation_date': installation_date, 'name': name}}, {_ORDER_DIM}) "
        f"FILTER (WHERE feed = '{f}') AS w_{f}" for f in ("power", "speed", "temp", "vibration"))
    cols = ", ".join(f"w_{f}.sensor_id AS sensor_id_{f}, w_{f}.installation_date AS installation_date_{f}"
                     for f in ("power", "speed", "temp", "vibration"))
    return (f"SELECT Path, {cols}, sha256(Path) AS component_key, "
            f"coalesce(w_power.name, w_speed.name, w_temp.name, w_vibration.name) AS component_name, "
            f"{_levels('Path')} FROM (SELECT Path, {picks} FROM ({_BRONZE_REGISTRIES}) "
            f"WHERE Path IS NOT NULL GROUP BY Path)")


DIM_COMPONENT_SQL = _dim_body()


def _fact_body() -> str:
    parts = []
    for feed, meas in (("speed", [("speed_hz", "hertz", "'Hz'")]), ("temp", [("temp_c", "degrees_c", "'C'")]),
                       ("vibration", [("vibration_acceleration", "acceleration", "'m/s^2'"),
                                      ("vibration_velocity", "velocity", "'mm/s'"),
                                      ("vibration_peak_to_peak", "peak_to_peak", "'mm'")])):
        for name, col, unit in meas:
            parts.append(f"SELECT '{feed}' AS feed, sensor_id, \"timestamp\" AS event_ts, '{name}' AS measurement, "
                         f"CAST({col} AS DOUBLE) AS value_double, CAST(NULL AS VARCHAR) AS value_string, "
                         f"{unit} AS unit, _ingest_date, _source_file FROM ({_flags(feed)}) WHERE _is_valid")
    parts.append(f"SELECT 'power' AS feed, sensor_id, \"timestamp\" AS event_ts, 'power_state' AS measurement, "
                 f"CAST(NULL AS DOUBLE) AS value_double, status AS value_string, CAST(NULL AS VARCHAR) AS unit, "
                 f"_ingest_date, _source_file FROM ({_flags('power')}) WHERE _is_valid")
    union = " UNION ALL ".join(parts)
    return (f"SELECT r.event_ts, l.component_key, r.sensor_id, r.measurement, r.value_double, r.value_string, "
            f"r.unit, r._ingest_date, r._source_file FROM ({union}) r "
            f"JOIN ({SENSOR_LOOKUP_MAP_SQL}) l ON r.feed = l.feed AND r.sensor_id = l.sensor_id")


FACT_MEASUREMENT_LONG_SQL = _fact_body()

_HEALTH_AGG = f"""
SELECT component_key, date_trunc('minute', event_ts) AS time_bucket,
  avg(value_double) FILTER (WHERE measurement = 'speed_hz') AS avg_speed_hz,
  avg(value_double) FILTER (WHERE measurement = 'temp_c') AS avg_temp_c,
  avg(value_double) FILTER (WHERE measurement = 'vibration_velocity') AS avg_vibration_velocity,
  avg(value_double) FILTER (WHERE measurement = 'vibration_acceleration') AS avg_vibration_acceleration,
  avg(value_double) FILTER (WHERE measurement = 'vibration_peak_to_peak') AS avg_vibration_peak_to_peak,
  avg(CASE WHEN value_string = 'ON' THEN 1.0 WHEN value_string = 'OFF' THEN 0.0 END)
      FILTER (WHERE measurement = 'power_state') AS power_on_ratio
FROM ({FACT_MEASUREMENT_LONG_SQL}) GROUP BY 1, 2
"""

COMPONENT_HEALTH_1M_SQL = f"""
SELECT h.*, d.Path, d.component_name, d.uns_enterprise, d.uns_site, d.uns_area, d.uns_machine, d.uns_component
FROM ({_HEALTH_AGG}) h LEFT JOIN ({DIM_COMPONENT_SQL}) d USING (component_key)
"""

COMPONENT_STATS_SQL = f"""
SELECT component_key,
  avg(avg_speed_hz) AS mean_speed_hz, stddev_pop(avg_speed_hz) AS std_speed_hz,
  avg(avg_temp_c) AS mean_temp_c, stddev_pop(avg_temp_c) AS std_temp_c,
  avg(avg_vibration_velocity) AS mean_vibration_velocity, stddev_pop(avg_vibration_velocity) AS std_vibration_velocity
FROM ({COMPONENT_HEALTH_1M_SQL}) GROUP BY component_key
"""


def _z(v: str, m: str, s: str) -> str:
    return (f"CASE WHEN {v} IS NOT NULL AND {m} IS NOT NULL AND {s} IS NOT NULL "
            f"AND {s} > 1e-12 * greatest(1.0, abs({m})) THEN round(({v} - {m}) / {s}, 9) END")


_SCORED = f"""
SELECT h.*, s.mean_speed_hz, s.std_speed_hz, s.mean_temp_c, s.std_temp_c, s.mean_vibration_velocity,
  s.std_vibration_velocity,
  {_z('h.avg_temp_c', 's.mean_temp_c', 's.std_temp_c')} AS z_temp,
  {_z('h.avg_vibration_velocity', 's.mean_vibration_velocity', 's.std_vibration_velocity')} AS z_vibration_velocity
FROM ({COMPONENT_HEALTH_1M_SQL}) h LEFT JOIN ({COMPONENT_STATS_SQL}) s USING (component_key)
"""

COMPONENT_ANOMALIES_SQL = f"""
SELECT *, true AS anomaly_flag,
  list_filter([CASE WHEN z_temp > 3 THEN 'TEMP_SPIKE_VS_BASELINE' END,
               CASE WHEN z_vibration_velocity > 1 THEN 'VIBRATION_SPIKE_VS_BASELINE' END], lambda x: x IS NOT NULL)
    AS anomaly_reason
FROM ({_SCORED}) WHERE z_temp > 3 OR z_vibration_velocity > 1
"""

MAINTENANCE_RECOMMENDATIONS_SQL = f"""
SELECT component_key, max(Path) AS Path, max(component_name) AS component_name,
  max(uns_enterprise) AS uns_enterprise, max(uns_site) AS uns_site, max(uns_area) AS uns_area,
  max(uns_machine) AS uns_machine, max(uns_component) AS uns_component,
  count(DISTINCT time_bucket) AS anomaly_count, max(time_bucket) AS latest_anomaly_time,
  list_sort(list_distinct(flatten(list(anomaly_reason)))) AS anomaly_reasons,
  CASE WHEN bool_or(z_temp > 3) AND bool_or(z_vibration_velocity > 1)
         THEN 'Inspect bearings/mountings and check lubrication; vibration + temperature spikes vs baseline.'
       WHEN bool_or(z_vibration_velocity > 1) THEN 'Inspect bearings/mountings; vibration spike vs baseline detected.'
       WHEN bool_or(z_temp > 3) THEN 'Check lubrication/friction points; temperature spike vs baseline detected.'
       ELSE 'Review component telemetry; anomaly detected.' END AS recommendation
FROM ({COMPONENT_ANOMALIES_SQL}) GROUP BY component_key
"""

TOP_COMPONENTS_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, component_key) AS INTEGER) AS rank, component_key,
  uns_machine, uns_component, anomaly_count, latest_anomaly_time, anomaly_reasons, recommendation
FROM ({MAINTENANCE_RECOMMENDATIONS_SQL}) ORDER BY anomaly_count DESC, component_key LIMIT 20
"""

LATEST_HEALTH_REPORT_SQL = f"""
SELECT time_bucket, component_key, uns_machine, uns_component, avg_speed_hz, avg_temp_c, avg_vibration_velocity
FROM ({COMPONENT_HEALTH_1M_SQL}) ORDER BY time_bucket DESC, component_key LIMIT 50
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT t AS threshold,
  count(*) FILTER (WHERE z_temp > t OR z_vibration_velocity > t) AS anomalous_buckets,
  count(*) FILTER (WHERE z_temp > t) AS temp_buckets,
  count(*) FILTER (WHERE z_vibration_velocity > t) AS velocity_buckets,
  count(DISTINCT component_key) FILTER (WHERE z_temp > t OR z_vibration_velocity > t) AS components
FROM ({_SCORED}) CROSS JOIN (VALUES (1.0), (2.0), (3.0)) v(t) GROUP BY t
"""

EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    [f"""SELECT '{f}_components' AS table_name, e.name AS expectation, e.passed, n - e.passed AS failed
FROM (SELECT count(*) AS n,
  [{{'name': 'uid_not_null', 'passed': count(UID)}}, {{'name': 'path_not_null', 'passed': count(Path)}},
   {{'name': 'sensor_id_not_null', 'passed': count(sensor_id)}},
   {{'name': 'installation_date_parsed', 'passed': count({_date('installation_date')})}},
   {{'name': 'name_not_null', 'passed': count(name)}}] AS l FROM {f}_components), unnest(l) AS u(e)"""
     for f in ("power", "speed", "temp", "vibration")]
    + [f"""SELECT '{f}_readings' AS table_name, e.name AS expectation, e.passed, n - e.passed AS failed
FROM (SELECT count(*) AS n, [{{'name': 'uid_not_null', 'passed': count_if(_q_uid_ok)}},
   {{'name': 'sensor_id_not_null', 'passed': count_if(_q_sid_ok)}},
   {{'name': 'timestamp_parsed', 'passed': count_if(_q_ts_ok)}}, {extra}] AS l FROM ({_flags(f)})), unnest(l) AS u(e)"""
       for f, extra in (
           ("power", "{'name': 'status_is_on_off', 'passed': count_if(_q_status_ok)}"),
           ("speed", "{'name': 'hertz_numeric', 'passed': count_if(_q_hz_ok)}, "
                     "{'name': 'hertz_range', 'passed': count_if(coalesce(_q_hz_rng, false))}"),
           ("temp", "{'name': 'degrees_numeric', 'passed': count_if(_q_deg_ok)}, "
                    "{'name': 'unit_is_c_or_f', 'passed': count_if(_q_unit_ok)}"),
           ("vibration", "{'name': 'acc_numeric', 'passed': count_if(_q_acc_ok)}, "
                         "{'name': 'vel_numeric', 'passed': count_if(_q_vel_ok)}, "
                         "{'name': 'p2p_numeric', 'passed': count_if(_q_p2p_ok)}"))])

REFERENCE_SQL = {
    "power_readings_validation": POWER_READINGS_VALIDATION_SQL,
    "speed_readings_validation": SPEED_READINGS_VALIDATION_SQL,
    "temp_readings_validation": TEMP_READINGS_VALIDATION_SQL,
    "vibration_readings_validation": VIBRATION_READINGS_VALIDATION_SQL,
    "bronze_registries": BRONZE_REGISTRIES_SQL,
    "expectation_metrics": EXPECTATION_METRICS_SQL,
    "sensor_lookup_map": SENSOR_LOOKUP_MAP_SQL,
    "dim_component": DIM_COMPONENT_SQL,
    "fact_measurement_long": FACT_MEASUREMENT_LONG_SQL,
    "component_health_1m": COMPONENT_HEALTH_1M_SQL,
    "component_stats": COMPONENT_STATS_SQL,
    "component_anomalies": COMPONENT_ANOMALIES_SQL,
    "maintenance_recommendations": MAINTENANCE_RECOMMENDATIONS_SQL,
}

# -- keys, profiles and lineage ----------------------------------------------------
_FEEDS = ("power", "speed", "temp", "vibration")
_TABLES = [f"{f}_components" for f in _FEEDS] + [f"{f}_readings" for f in _FEEDS]
_LINEAGE = ("_ingest_ts", "_ingest_date", "_source_file", "_source_file_mod_time", "_source_file_size")
_LANDED = {
    "components": ["UID", "Path", "installation_date", "sensor_id", "name"],
    "power": ["UID", "sensor_id", "timestamp", "status"],
    "speed": ["UID", "sensor_id", "timestamp", "hertz"],
    "temp": ["UID", "sensor_id", "timestamp", "degrees", "unit"],
    "vibration": ["UID", "sensor_id", "timestamp", "acceleration", "velocity", "peak_to_peak", "firmware"],
}


def _landed(table: str) -> list[str]:
    feed, kind = table.split("_", 1)
    return _LANDED["components"] if kind == "components" else _LANDED[feed]


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, UID, count(*) AS occurrences, count(DISTINCT _source_file) AS files "
    f"FROM {t} WHERE UID IS NOT NULL GROUP BY UID HAVING count(*) > 1" for t in _TABLES)

NATURAL_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, sensor_id, event_ts, count(*) AS rows, count(DISTINCT UID) AS distinct_uids "
    f"FROM (SELECT sensor_id, {_ts('timestamp')} AS event_ts, UID FROM {f}_readings) "
    f"WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY sensor_id, event_ts HAVING count(*) > 1"
    for f in _FEEDS)

_VALID_NARROW = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, UID, sensor_id, \"timestamp\" AS event_ts, _ingest_ts AT TIME ZONE 'UTC' AS _ingest_ts, "
    f"_ingest_date, _source_file FROM ({_flags(f)}) WHERE _is_valid" for f in _FEEDS)

DEDUPE_READINGS_BY_UID_SQL = f"""
SELECT feed, UID, w.sensor_id AS sensor_id, w.event_ts AS event_ts, w._ingest_ts AS _ingest_ts,
  w._source_file AS _source_file
FROM (SELECT feed, UID, arg_max({{'sensor_id': sensor_id, 'event_ts': event_ts, '_ingest_ts': _ingest_ts,
  '_source_file': _source_file}}, (_ingest_ts, _source_file)) AS w FROM ({_VALID_NARROW}) GROUP BY feed, UID)
"""


def _dup_deliveries(t: str) -> str:
    cols = ", ".join(f'"{c}"' for c in _landed(t))
    return (f"SELECT '{t}' AS feed, _source_file, _ingest_date, sum(n) AS rows, "
            f"sum(CASE WHEN (_ingest_ts, _source_file) > first_file THEN n ELSE 0 END) AS repeated_rows, "
            f"sum(n) = sum(CASE WHEN (_ingest_ts, _source_file) > first_file THEN n ELSE 0 END) AS resent "
            f"FROM (SELECT *, min((_ingest_ts, _source_file)) OVER (PARTITION BY {cols}) AS first_file "
            f"FROM (SELECT {cols}, _ingest_ts, _source_file, _ingest_date, count(*) AS n FROM {t} "
            f"GROUP BY ALL)) GROUP BY _source_file, _ingest_date")


DUPLICATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(_dup_deliveries(t) for t in _TABLES)

_KNOWN = " UNION ".join(f"SELECT DISTINCT '{f}' AS feed, sensor_id FROM {f}_components WHERE sensor_id IS NOT NULL"
                        for f in _FEEDS)

ORPHAN_READINGS_SQL = f"""
SELECT r.feed, r.UID, r.sensor_id, r.event_ts, r._source_file FROM ({_VALID_NARROW}) r
WHERE NOT EXISTS (SELECT 1 FROM ({_KNOWN}) k WHERE k.feed = r.feed AND k.sensor_id = r.sensor_id)
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT feed, lateness_days, rows, rows / sum(rows) OVER (PARTITION BY feed) AS share FROM (
  SELECT feed, CAST(datediff('day', CAST(event_ts AS DATE), CAST(strptime(_ingest_date, '%Y%m%d') AS DATE)) AS INTEGER)
    AS lateness_days, count(*) AS rows FROM ({_VALID_NARROW}) GROUP BY ALL)
"""

_FLAGGED = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, UID, sensor_id, timestamp_text, _ingest_date, _source_file, _quarantine_reason, "
    f"_is_valid FROM ({_flags(f)})" for f in _FEEDS)

QUARANTINE_REASON_SUMMARY_SQL = f"""
WITH f AS ({_FLAGGED}),
t AS (SELECT feed, _ingest_date, count(*) AS n FROM f GROUP BY ALL),
r AS (SELECT feed, _ingest_date, unnest(_quarantine_reason) AS reason FROM f WHERE NOT _is_valid)
SELECT r.feed, r._ingest_date, reason, count(*) AS rows, count(*) / any_value(t.n) AS share
FROM r JOIN t USING (feed, _ingest_date) GROUP BY ALL
"""

DATA_QUALITY_DAILY_TREND_SQL = f"""
WITH f AS ({_FLAGGED}), k AS ({_KNOWN})
SELECT f.feed, f._ingest_date, count(*) AS rows, count(*) FILTER (WHERE _is_valid) AS valid_rows,
  count(*) FILTER (WHERE NOT _is_valid) AS quarantined_rows,
  count(*) FILTER (WHERE _is_valid AND k.sensor_id IS NULL) AS orphan_rows,
  count(*) FILTER (WHERE _is_valid AND k.sensor_id IS NOT NULL) AS mapped_rows
FROM f LEFT JOIN k ON f.feed = k.feed AND f.sensor_id = k.sensor_id GROUP BY ALL
"""

TOP_SENSORS_BY_VOLUME_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{f}' AS feed,
  CAST(row_number() OVER (ORDER BY count(*) DESC, sensor_id) AS INTEGER) AS rank, sensor_id, count(*) AS rows,
  count(*) / (SELECT count(*) FROM {f}_readings) AS share
  FROM {f}_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id) WHERE rank <= 10""" for f in _FEEDS)

FIRMWARE_ROLLOUT_REPORT_SQL = f"""
SELECT firmware, count(DISTINCT sensor_id) AS sensors, count(*) AS rows, count(*) FILTER (WHERE _is_valid) AS valid_rows,
  (count(*) - count(*) FILTER (WHERE _is_valid)) / count(*) AS quarantined_share,
  avg(velocity) FILTER (WHERE _is_valid) AS mean_velocity
FROM ({_flags('vibration')}) GROUP BY firmware
"""

TEMPERATURE_UNIT_MIX_SQL = f"""
SELECT sensor_id, c_rows, f_rows, CASE WHEN c_rows < f_rows THEN 'C' ELSE 'F' END AS minority_unit FROM (
  SELECT sensor_id, count(*) FILTER (WHERE unit = 'C') AS c_rows, count(*) FILTER (WHERE unit = 'F') AS f_rows
  FROM ({_flags('temp')}) WHERE _is_valid GROUP BY sensor_id) WHERE c_rows > 0 AND f_rows > 0
"""

PATH_MACHINE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{f}_components' AS table_name, count(*) FILTER (WHERE contains(Path, 'Capper')) AS contains, "
    f"count(*) FILTER (WHERE Path IS NOT NULL AND NOT contains(Path, 'Capper')) AS lacks, "
    f"count(*) FILTER (WHERE Path IS NULL) AS null_path FROM {f}_components" for f in _FEEDS)

UID_FORMAT_CHECK_SQL = """
SELECT 'power_components' AS table_name, UID, _source_file FROM power_components
WHERE UID IS NOT NULL AND NOT regexp_full_match(UID, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL
SELECT 'power_readings' AS table_name, UID, _source_file FROM power_readings
WHERE UID IS NOT NULL AND NOT regexp_full_match(UID, '[0-9a-fA-F-]{36}')
"""

FEED_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, max(_ingest_ts) AT TIME ZONE 'UTC' AS last_ingest_ts, max(_ingest_date) AS last_ingest_date, "
    f"CAST((epoch_us(TIMESTAMPTZ '2026-02-13 02:00:00+00') - epoch_us(max(_ingest_ts))) // 60000000 AS BIGINT) "
    f"AS lag_minutes, (epoch_us(TIMESTAMPTZ '2026-02-13 02:00:00+00') - epoch_us(max(_ingest_ts))) // 60000000 > 1440 "
    f"AS stale FROM {t}" for t in _TABLES)

MISSING_DELIVERY_DAYS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS feed, strftime(d, '%Y%m%d') AS missing_date FROM (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d
  FROM (SELECT DISTINCT CAST(strptime(_ingest_date, '%Y%m%d') AS DATE) AS d FROM {t}))
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(strptime(_ingest_date, '%Y%m%d') AS DATE) FROM {t})""" for t in _TABLES)

REGISTRY_SENSOR_HISTORY_SQL = f"""
SELECT feed, Path, sensor_id, installed, registry_rows,
  sensor_id = arg_max(sensor_id, (best, sensor_id)) OVER (PARTITION BY feed, Path) AS is_current FROM (
  SELECT feed, Path, sensor_id, max(installation_date) AS installed, count(*) AS registry_rows,
    max({_ORDER}) AS best
  FROM ({_BRONZE_REGISTRIES}) WHERE Path IS NOT NULL AND sensor_id IS NOT NULL GROUP BY ALL)
"""


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}) FILTER (WHERE {both}) > 1e-12 * greatest(1.0, pow(avg({a}) FILTER (WHERE {both}), 2)) "
            f"AND var_pop({b}) FILTER (WHERE {both}) > 1e-12 * greatest(1.0, pow(avg({b}) FILTER (WHERE {both}), 2)) "
            f"THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) FILTER (WHERE {both}) / "
            f"sqrt(var_pop({a}) FILTER (WHERE {both}) * var_pop({b}) FILTER (WHERE {both})))) END")


SIGNAL_CORRELATION_SQL = f"""
SELECT component_key,
  {_corr('avg_speed_hz', 'avg_temp_c')} AS corr_speed_temp,
  {_corr('avg_speed_hz', 'avg_vibration_velocity')} AS corr_speed_velocity,
  {_corr('avg_temp_c', 'avg_vibration_velocity')} AS corr_temp_velocity,
  count(*) FILTER (WHERE avg_speed_hz IS NOT NULL AND avg_temp_c IS NOT NULL) AS n_speed_temp,
  count(*) FILTER (WHERE avg_speed_hz IS NOT NULL AND avg_vibration_velocity IS NOT NULL) AS n_speed_velocity,
  count(*) FILTER (WHERE avg_temp_c IS NOT NULL AND avg_vibration_velocity IS NOT NULL) AS n_temp_velocity
FROM ({COMPONENT_HEALTH_1M_SQL}) GROUP BY component_key
"""

POWER_ON_TIME_DAILY_SQL = f"""
SELECT component_key, CAST(event_ts AS DATE) AS event_date, count(*) FILTER (WHERE value_string = 'ON') AS on_samples,
  count(*) FILTER (WHERE value_string = 'OFF') AS off_samples,
  count(*) FILTER (WHERE value_string = 'ON') / count(*) AS on_ratio
FROM ({FACT_MEASUREMENT_LONG_SQL}) WHERE measurement = 'power_state' AND value_string IN ('ON', 'OFF') GROUP BY ALL
"""

MACHINE_HOURLY_ROLLUP_SQL = f"""
SELECT uns_site, uns_machine, date_trunc('hour', time_bucket) AS hour, count(DISTINCT component_key) AS components,
  count(*) AS buckets, avg(avg_speed_hz) AS avg_speed_hz, max(avg_temp_c) AS max_temp_c,
  max(avg_vibration_velocity) AS max_vibration_velocity, avg(power_on_ratio) AS power_on_ratio
FROM ({COMPONENT_HEALTH_1M_SQL}) GROUP BY ALL
"""

POWER_STATE_FORWARD_FILL_SQL = f"""
SELECT component_key, time_bucket, power_on_ratio,
  coalesce(power_on_ratio, last_value(power_on_ratio IGNORE NULLS) OVER (PARTITION BY component_key ORDER BY time_bucket
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS power_on_ratio_filled,
  power_on_ratio IS NULL AND power_on_ratio_filled IS NOT NULL AS filled
FROM ({COMPONENT_HEALTH_1M_SQL})
"""


def _rolling(x: str, v: str) -> str:
    w = ("OVER (PARTITION BY component_key ORDER BY time_bucket "
         "RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)")
    return (f"count({v}) {w} AS n_{x}, CASE WHEN count({v}) {w} > 0 THEN avg({v}) {w} END AS rolling_mean_{x}, "
            f"CASE WHEN count({v}) {w} > 0 THEN sqrt(greatest(var_pop({v}) {w}, 0.0)) END AS rolling_std_{x}")


ROLLING_BASELINE_ZSCORE_SQL = f"""
SELECT component_key, time_bucket, avg_temp_c, n_temp, rolling_mean_temp, rolling_std_temp,
  {_z('avg_temp_c', 'rolling_mean_temp', 'rolling_std_temp')} AS z_temp,
  avg_vibration_velocity, n_velocity, rolling_mean_velocity, rolling_std_velocity,
  {_z('avg_vibration_velocity', 'rolling_mean_velocity', 'rolling_std_velocity')} AS z_velocity
FROM (SELECT component_key, time_bucket, avg_temp_c, avg_vibration_velocity,
  {_rolling('temp', 'avg_temp_c')}, {_rolling('velocity', 'avg_vibration_velocity')}
  FROM ({COMPONENT_HEALTH_1M_SQL}))
"""

MAINTENANCE_RISK_RANKING_SQL = f"""
SELECT component_key, uns_site, uns_machine, uns_component, anomaly_count, latest_anomaly_time, recommendation,
  CAST(row_number() OVER (ORDER BY anomaly_count DESC, latest_anomaly_time DESC, component_key) AS INTEGER) AS plant_rank,
  CAST(row_number() OVER (PARTITION BY uns_site, uns_machine
       ORDER BY anomaly_count DESC, latest_anomaly_time DESC, component_key) AS INTEGER) AS machine_rank
FROM ({MAINTENANCE_RECOMMENDATIONS_SQL})
"""

UNS_HIERARCHY_ROLLUP_SQL = f"""
WITH a AS (SELECT CAST(time_bucket AS DATE) AS day, uns_site, uns_area, uns_machine, component_key
           FROM ({COMPONENT_ANOMALIES_SQL}))
SELECT day, 'plant' AS level, NULL::VARCHAR AS uns_site, NULL::VARCHAR AS uns_area, NULL::VARCHAR AS uns_machine,
  count(*) AS anomalous_buckets, count(DISTINCT component_key) AS components FROM a GROUP BY day
UNION ALL SELECT day, 'site', uns_site, NULL, NULL, count(*), count(DISTINCT component_key) FROM a GROUP BY day, uns_site
UNION ALL SELECT day, 'area', uns_site, uns_area, NULL, count(*), count(DISTINCT component_key) FROM a
  GROUP BY day, uns_site, uns_area
UNION ALL SELECT day, 'machine', uns_site, uns_area, uns_machine, count(*), count(DISTINCT component_key) FROM a
  GROUP BY day, uns_site, uns_area, uns_machine
"""

MACHINE_RUN_SESSIONS_SQL = f"""
WITH h AS (SELECT h.component_key, h.time_bucket, h.avg_speed_hz, h.avg_temp_c, a.component_key IS NOT NULL AS anom
           FROM ({COMPONENT_HEALTH_1M_SQL}) h LEFT JOIN ({COMPONENT_ANOMALIES_SQL}) a
           ON h.component_key = a.component_key AND h.time_bucket = a.time_bucket),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_bucket - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY component_key ORDER BY time_bucket ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, lag(time_bucket) OVER (PARTITION BY component_key ORDER BY time_bucket) AS prev FROM h))
SELECT component_key, min(time_bucket) AS session_start, max(time_bucket) AS session_end, count(*) AS buckets,
  avg(avg_speed_hz) AS mean_speed_hz, max(avg_temp_c) AS max_temp_c, count(*) FILTER (WHERE anom) AS anomalous_buckets
FROM s GROUP BY component_key, session
"""

CANONICAL_READING_RECORD_SQL = " UNION ALL ".join(f"""
SELECT '{f}' AS feed, r.UID, r.sensor_id, r."timestamp",
  {{'acceleration': {'r.acceleration' if f == 'vibration' else 'NULL::DOUBLE'},
    'velocity': {'r.velocity' if f == 'vibration' else 'NULL::DOUBLE'},
    'peak_to_peak': {'r.peak_to_peak' if f == 'vibration' else 'NULL::DOUBLE'},
    'hertz': {'r.hertz' if f == 'speed' else 'NULL::DOUBLE'},
    'degrees': {'r.degrees' if f == 'temp' else 'NULL::DOUBLE'},
    'unit': {'r.unit' if f == 'temp' else 'NULL::VARCHAR'},
    'status': {'r.status' if f == 'power' else 'NULL::VARCHAR'}}} AS measurements,
  l.Path, l.installation_date
FROM ({_flags(f)}) r LEFT JOIN ({SENSOR_LOOKUP_MAP_SQL}) l ON l.feed = '{f}' AND l.sensor_id = r.sensor_id
WHERE r._is_valid""" for f in _FEEDS)

REFERENCE_SQL.update({
    "orphan_readings": ORPHAN_READINGS_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "quarantine_reason_summary": QUARANTINE_REASON_SUMMARY_SQL,
    "data_quality_daily_trend": DATA_QUALITY_DAILY_TREND_SQL,
    "top_sensors_by_volume": TOP_SENSORS_BY_VOLUME_SQL,
    "firmware_rollout_report": FIRMWARE_ROLLOUT_REPORT_SQL,
    "temperature_unit_mix": TEMPERATURE_UNIT_MIX_SQL,
    "path_machine_check": PATH_MACHINE_CHECK_SQL,
    "uid_format_check": UID_FORMAT_CHECK_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "missing_delivery_days": MISSING_DELIVERY_DAYS_SQL,
    "registry_sensor_history": REGISTRY_SENSOR_HISTORY_SQL,
    "signal_correlation": SIGNAL_CORRELATION_SQL,
    "power_on_time_daily": POWER_ON_TIME_DAILY_SQL,
    "machine_hourly_rollup": MACHINE_HOURLY_ROLLUP_SQL,
    "power_state_forward_fill": POWER_STATE_FORWARD_FILL_SQL,
    "rolling_baseline_zscore": ROLLING_BASELINE_ZSCORE_SQL,
    "canonical_reading_record": CANONICAL_READING_RECORD_SQL,
})

RAW_TYPED_WITH_RESCUE_SQL = f"""
SELECT UID, sensor_id, "timestamp", {_num('hertz')} AS hertz,
  CASE WHEN hertz IS NOT NULL AND hertz <> '' AND {_num('hertz')} IS NULL THEN json_object('hertz', hertz)::VARCHAR END
    AS _rescued_data, _source_file
FROM speed_readings
"""

SENSOR_REPLACEMENT_GAPS_SQL = f"""
WITH h AS ({REGISTRY_SENSOR_HISTORY_SQL}),
r AS (SELECT feed, sensor_id, min(event_ts) AS first_reading, max(event_ts) AS last_reading
      FROM ({_VALID_NARROW}) GROUP BY ALL),
s AS (SELECT h.feed, h.Path, h.sensor_id, h.installed, r.first_reading, r.last_reading
      FROM h LEFT JOIN r ON h.feed = r.feed AND h.sensor_id = r.sensor_id),
p AS (SELECT feed, Path,
        lag(sensor_id) OVER w AS old_sensor_id, lag(last_reading) OVER w AS old_last_reading,
        sensor_id AS new_sensor_id, installed AS new_installed, first_reading AS new_first_reading
      FROM s WINDOW w AS (PARTITION BY feed, Path ORDER BY installed ASC NULLS FIRST, sensor_id))
SELECT *, CAST(floor((epoch(new_first_reading) - epoch(old_last_reading)) / 60) AS BIGINT) AS gap_minutes
FROM p WHERE old_sensor_id IS NOT NULL
"""

REFERENCE_SQL["sensor_replacement_gaps"] = SENSOR_REPLACEMENT_GAPS_SQL

_RULE_COLUMN = {
    "UID is null": "UID", "sensor_id is null": "sensor_id", "timestamp parse failed": "timestamp", "status not in ON/OFF": "status",
    "hertz not numeric": "hertz", "hertz out of range (0-500)": "hertz", "degrees not numeric": "degrees", "unit not in C/F": "unit",
    "degrees out of range (-50..300)": "degrees", "acceleration not numeric": "acceleration", "velocity not numeric": "velocity",
    "peak_to_peak not numeric": "peak_to_peak", "acceleration out of range (0-100)": "acceleration",
    "velocity out of range (0-100)": "velocity", "peak_to_peak out of range (0-1000)": "peak_to_peak",
}


def _with_text(feed: str) -> str:
    """Flagged readings beside their landed row, matched by the row's place in the table."""
    table = f"(SELECT *, row_number() OVER () AS n FROM {feed}_readings)"
    flagged = _flags(feed).replace(f"FROM {feed}_readings", f"FROM {table}").replace("_ingest_ts,", "n, _ingest_ts,", 1)
    return f"SELECT f.n, f._quarantine_reason, f._is_valid, t.* EXCLUDE (n) FROM ({flagged}) f JOIN {table} t USING (n)"


QUARANTINE_REJECTED_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, UID, sensor_id, '{message}' AS reason, '{_RULE_COLUMN[message]}' AS column_name, "
    f"\"{_RULE_COLUMN[message]}\" AS delivered_text, _ingest_date, _source_file "
    f"FROM ({_with_text(f)}) WHERE NOT _is_valid AND list_contains(_quarantine_reason, '{message}')"
    for f in _FEEDS for _, message in _COMMON + _FEED_RULES[f])

_WITH_CORRECTIONS = " UNION ALL ".join(
    "SELECT '{0}' AS feed, UID, _ingest_ts, _quarantine_reason, _is_valid FROM ({1})".format(
        f, _flags(f).replace(f"FROM {f}_readings", f"FROM {table}"))
    for f in _FEEDS for table in (f"{f}_readings", f"{f}_corrections"))

QUARANTINE_RECOVERY_RATE_SQL = f"""
WITH r AS ({_WITH_CORRECTIONS}),
bad AS (SELECT feed, UID, rule, min(_ingest_ts) AS since FROM (SELECT feed, UID, _ingest_ts, unnest(_quarantine_reason) AS rule
        FROM r WHERE NOT _is_valid AND UID IS NOT NULL) GROUP BY ALL)
SELECT feed, rule, count(*) AS quarantined_ids, count(*) FILTER (WHERE repaired) AS recovered_ids,
  count(*) FILTER (WHERE repaired) / count(*) AS recovery_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM r WHERE r.feed = bad.feed AND r.UID = bad.UID AND r._is_valid AND r._ingest_ts > bad.since) AS repaired
      FROM bad) GROUP BY feed, rule
"""

_MEASURES = {"power": 1, "speed": 1, "temp": 1, "vibration": 3}
_LONG_ROWS = " + ".join(f"{n} * (SELECT count(*) FROM ({_flags(f)}) WHERE _is_valid)" for f, n in _MEASURES.items())
CONFORMED_EXPECTATION_METRICS_SQL = f"""
WITH p AS (SELECT DISTINCT Path FROM ({_BRONZE_REGISTRIES})), f AS (SELECT count(*) AS n FROM ({FACT_MEASUREMENT_LONG_SQL})),
h AS (SELECT count(*) AS n FROM ({COMPONENT_HEALTH_1M_SQL})), r AS (SELECT {_LONG_ROWS} AS n)
SELECT 'dim_component' AS table_name, unnest(['path_not_null', 'component_key_not_null']) AS expectation,
  count(Path) AS passed, count(*) - count(Path) AS failed FROM p
UNION ALL SELECT 'fact_measurement_long', unnest(['event_ts_not_null', 'measurement_not_null']), n, 0 FROM r
UNION ALL SELECT 'fact_measurement_long', 'component_key_not_null', f.n, r.n - f.n FROM f, r
UNION ALL SELECT 'component_health_1m', unnest(['time_bucket_not_null', 'component_key_not_null']), n, 0 FROM h
"""

ANOMALY_SOURCE_TRACE_SQL = f"""
SELECT f.component_key, f._source_file, count(DISTINCT a.time_bucket) AS anomalous_minutes, count(*) AS readings
FROM ({FACT_MEASUREMENT_LONG_SQL}) f JOIN ({COMPONENT_ANOMALIES_SQL}) a
  ON f.component_key = a.component_key AND date_trunc('minute', f.event_ts) = a.time_bucket
 AND ((f.measurement = 'temp_c' AND list_contains(a.anomaly_reason, 'TEMP_SPIKE_VS_BASELINE'))
   OR (f.measurement = 'vibration_velocity' AND list_contains(a.anomaly_reason, 'VIBRATION_SPIKE_VS_BASELINE')))
GROUP BY ALL
"""

SILENT_SENSORS_SQL = f"""
WITH s AS ({" UNION ALL ".join(f"SELECT '{f}' AS feed, component_key, Path, sensor_id_{f} AS sensor_id FROM ({DIM_COMPONENT_SQL}) WHERE sensor_id_{f} IS NOT NULL" for f in _FEEDS)}),
l AS ({" UNION ALL ".join(f'SELECT {chr(39)}{f}{chr(39)} AS feed, sensor_id, max("timestamp") AS last_reading_ts FROM ({_flags(f)}) WHERE _is_valid GROUP BY sensor_id' for f in _FEEDS)}),
h AS (SELECT component_key, time_bucket FROM ({COMPONENT_HEALTH_1M_SQL}))
SELECT s.*, l.last_reading_ts, (SELECT count(*) FROM h WHERE h.component_key = s.component_key
  AND (l.last_reading_ts IS NULL OR h.time_bucket > l.last_reading_ts)) AS silent_minutes
FROM s LEFT JOIN l USING (feed, sensor_id)
"""

REFERENCE_SQL.update({
    "quarantine_rejected_text": QUARANTINE_REJECTED_TEXT_SQL,
    "quarantine_recovery_rate": QUARANTINE_RECOVERY_RATE_SQL,
    "conformed_expectation_metrics": CONFORMED_EXPECTATION_METRICS_SQL,
    "anomaly_source_trace": ANOMALY_SOURCE_TRACE_SQL,
    "silent_sensors": SILENT_SENSORS_SQL,
})
