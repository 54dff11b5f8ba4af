"""DuckDB SQL stating what each job in :mod:`tradeloom.plans.jobs` returns.

The tables are registered as views under their own names. The statements are
written independently of the Spark code, straight from the definitions in
the job docstrings, and serve as tests of it: tests compare each job's
result with its statement. Shared pieces (text cleaning, number reading, the
code table, the panel) are built once below and spliced into the statements.
"""

from __future__ import annotations

# White space at the ends of a text: Unicode spaces plus the ASCII controls
# treated as space.
_WS = r"[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NULL_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', "
    "'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _whole(x: str) -> str:
    d = _num(x)
    return f"(CASE WHEN abs({d}) <= 2147483647 AND {d} = floor({d}) THEN CAST({d} AS INTEGER) END)"


def _nonan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_NULL_TOKENS}) THEN NULL ELSE {x} END)"


def _pad(x: str) -> str:
    return f"(CASE WHEN length({x}) < 3 THEN lpad({x}, 3, '0') ELSE {x} END)"


SERIES = (
    "NY.GDP.MKTP.CD", "NY.GDP.MKTP.KD", "NY.GDP.PCAP.KD", "FP.CPI.TOTL.ZG", "SP.POP.TOTL",
    "NV.IND.MANF.ZS", "AG.LND.AGRI.ZS", "NE.EXP.GNFS.ZS", "NE.IMP.GNFS.ZS",
)
_SER = ", ".join(f"'{s}'" for s in SERIES)
_SCOL = [s.replace(".", "_") for s in SERIES]
_YEARS = ", ".join(f"'YR{y}'" for y in range(2000, 2024))

ATTRS_ALL = (
    "distw_harmonic", "distw_arithmetic", "dist", "main_city_source_o", "main_city_source_d", "distcap",
    "contig", "diplo_disagreement", "comlang_off", "comlang_ethno", "comcol", "col45", "legal_old_o",
    "legal_old_d", "comrelig", "heg_o", "heg_d", "col_dep_ever", "sibling_ever", "sever_year",
)
ATTRS = ("distw_harmonic", "contig", "comlang_off")

TRADE_COLS = (
    "period", "typeCode", "freqCode", "reporterCode", "reporterISO", "reporterDesc", "flowCode",
    "partnerCode", "partnerISO", "partnerDesc", "partner2Code", "clCode", "cmdCode", "cmdDesc",
    "customsCode", "motCode", "qtyUnitCode", "quantity", "netWgt", "trade_value", "isReported", "fetched_at",
)
_REC = (
    ("typeCode", "VARCHAR"), ("freqCode", "VARCHAR"), ("period", "VARCHAR"), ("reporterCode", "VARCHAR"),
    ("reporterISO", "VARCHAR"), ("flowCode", "VARCHAR"), ("partnerCode", "VARCHAR"), ("partnerISO", "VARCHAR"),
    ("partner2Code", "VARCHAR"), ("clCode", "VARCHAR"), ("cmdCode", "VARCHAR"), ("customsCode", "VARCHAR"),
    ("motCode", "VARCHAR"), ("trade_value", "DOUBLE"), ("quantity", "DOUBLE"), ("isReported", "BOOLEAN"),
)

# -- country codes -------------------------------------------------------------

CLEAN_CODES_CTE = f"""
clean_codes AS (
  SELECT row_id, upper({_strip('ISO3')}) AS ISO3, {_pad(_strip('CountryCode'))} AS CountryCode
  FROM country_codes
),
user_map AS (
  SELECT ISO3, arg_max(CountryCode, row_id) AS CountryCode FROM clean_codes
  WHERE ISO3 IS NOT NULL AND ISO3 <> '' AND CountryCode IS NOT NULL AND CountryCode <> ''
  GROUP BY ISO3
),
builtin AS (SELECT ISO3, max(CountryCode) AS CountryCode FROM code_overrides GROUP BY ISO3),
codes AS (
  SELECT coalesce(b.ISO3, u.ISO3) AS ISO3, coalesce(b.CountryCode, u.CountryCode) AS CountryCode,
         CASE WHEN b.ISO3 IS NOT NULL THEN 'builtin' ELSE 'user' END AS source
  FROM user_map u FULL OUTER JOIN builtin b ON u.ISO3 = b.ISO3
)"""

# -- payloads -----------------------------------------------------------------

PARSED_CTE = """
parsed AS (
  SELECT response_id, period, reporterCode,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) = 'ARRAY' THEN CASE WHEN json_array_length(payload) = 0 THEN 'empty' END
         WHEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.dataset') = 'ARRAY'
              THEN CASE WHEN json_array_length(payload, '$.dataset') = 0 THEN 'empty' END
         ELSE 'no_dataset' END AS reason,
    CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN NULL
         WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]')
         WHEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.dataset') = 'ARRAY'
              THEN json_extract(payload, '$.dataset[*]') END AS recs
  FROM trade_responses
)"""

_rec_cols = ",\n    ".join(
    f"TRY_CAST(rec->>'$.{n}' AS {t}) AS {n}" for n, t in _REC
)
FLAT_CTE = f"""
{PARSED_CTE},
exploded AS (
  SELECT response_id, unnest(recs) AS rec, unnest(range(len(recs))) AS i FROM parsed WHERE recs IS NOT NULL AND len(recs) > 0
),
flat AS (
  SELECT response_id, CAST(i AS INTEGER) AS record_index,
    {_rec_cols},
    rec->>'$.qtyUnit.code' AS qtyUnit_code, rec->>'$.qtyUnit.abbr' AS qtyUnit_abbr
  FROM exploded
)"""

_landed = ", ".join(
    _nonan(c) + f" AS {c}" if c in ("quantity", "netWgt", "trade_value") else c for c in TRADE_COLS
)
_from_flat = ", ".join(
    (_nonan(c) + f" AS {c}") if c in ("quantity", "trade_value")
    else (c if c in dict(_REC) else f"CAST(NULL AS {'DOUBLE' if c == 'netWgt' else 'TIMESTAMP' if c == 'fetched_at' else 'VARCHAR'}) AS {c}")
    for c in TRADE_COLS
)
EXTRACTS_CTE = f"""
{FLAT_CTE},
extracts AS (
  SELECT {_landed}, CAST(NULL AS VARCHAR) AS qtyUnit_code, CAST(NULL AS VARCHAR) AS qtyUnit_abbr FROM trade_flows
  UNION ALL
  SELECT {_from_flat}, qtyUnit_code, qtyUnit_abbr FROM flat
)"""

_FILTERS = (
    "typeCode = 'C' AND freqCode = 'A' AND clCode = 'HS' AND flowCode = 'M' AND partner2Code = '0' "
    "AND customsCode = 'C00' AND motCode = '0' AND length(cmdCode) = 2"
)
SELECTED_CTE = f"""
{CLEAN_CODES_CTE},
{EXTRACTS_CTE},
selected AS (
  SELECT * FROM extracts
  WHERE {_whole('period')} BETWEEN 2000 AND 2023
    AND reporterCode IN (SELECT CountryCode FROM codes WHERE CountryCode IS NOT NULL)
    AND {_FILTERS}
)"""

# -- indicators -----------------------------------------------------------------

SCAN_IND_CTE = f"""
scan AS (
  SELECT economy, time, series, {_nonan('value')} AS value FROM indicator_obs
  WHERE series IN ({_SER}) AND time IN ({_YEARS}) AND economy IN (SELECT ISO3 FROM codes)
)"""

_pivot_cols = ",\n  ".join(
    f"max(value) FILTER (WHERE series = '{s}') AS {c}" for s, c in zip(SERIES, _SCOL)
)
IND_CTE = f"""
{SCAN_IND_CTE},
ind AS (
  SELECT economy AS countryISO, CAST(replace(time, 'YR', '') AS INTEGER) AS Year,
  {_pivot_cols}
  FROM scan GROUP BY economy, time
)"""

_label_cols = ",\n  ".join(
    f"coalesce((SELECT arg_max(Description, row_id) FROM indicator_catalog WHERE ID = '{s}'), '{s}') AS l{i}"
    for i, s in enumerate(SERIES)
)
LABELS_CTE = f"""
labels AS (
  SELECT {_label_cols}
)"""

# -- gravity -------------------------------------------------------------------


def _gravity_cte(attrs) -> str:
    parsed = ", ".join(f"{_num(_tok(a))} AS {a}" for a in attrs)
    firsts = ", ".join(f"arg_min({a}, row_id) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in attrs)
    return f"""
gp AS (
  SELECT row_id, {_tok('iso3_o')} AS o, {_tok('iso3_d')} AS d, {parsed} FROM gravity_pairs
),
gk AS (
  SELECT *, CASE WHEN o IS NOT NULL AND d IS NOT NULL THEN least(o, d) END AS key_a,
            CASE WHEN o IS NOT NULL AND d IS NOT NULL THEN greatest(o, d) END AS key_b
  FROM gp
),
collapsed AS (
  SELECT key_a, key_b, {firsts} FROM gk WHERE key_a IS NOT NULL GROUP BY key_a, key_b
),
grav AS (SELECT key_a || '-' || key_b AS cepii_key, {", ".join(attrs)} FROM collapsed)"""


# -- panel ---------------------------------------------------------------------

_rest = [c for c in TRADE_COLS if c != "period"]
_ind_r = ", ".join(f"r.{c} AS r_{c}" for c in _SCOL)
_ind_p = ", ".join(f"p.{c} AS p_{c}" for c in _SCOL)
PANEL_CTE = f"""
{SELECTED_CTE},
{IND_CTE},
{_gravity_cte(ATTRS)},
yeared AS (SELECT {_whole('period')} AS year, * EXCLUDE (period) FROM selected),
panel AS (
  SELECT t.year, {", ".join("t." + c for c in _rest)}, t.qtyUnit_code, t.qtyUnit_abbr,
         {_ind_r}, {_ind_p}, g.distw_harmonic, g.contig, g.comlang_off
  FROM yeared t
  LEFT JOIN ind r ON r.countryISO = t.reporterISO AND r.Year = t.year
  LEFT JOIN ind p ON p.countryISO = t.partnerISO AND p.Year = t.year
  LEFT JOIN grav g ON g.cepii_key = CASE WHEN t.reporterISO IS NOT NULL AND t.partnerISO IS NOT NULL
       THEN least(t.reporterISO, t.partnerISO) || '-' || greatest(t.reporterISO, t.partnerISO) END
)"""

# Numeric panel columns in panel order: (name expression, value expression).
_NUMERIC = (
    [("'year'", "CAST(year AS DOUBLE)"), ("'quantity'", "quantity"), ("'netWgt'", "netWgt"), ("'trade_value'", "trade_value")]
    + [(f"(SELECT l{i} FROM labels) || '_reporter'", f"r_{c}") for i, c in enumerate(_SCOL)]
    + [(f"(SELECT l{i} FROM labels) || '_partner'", f"p_{c}") for i, c in enumerate(_SCOL)]
    + [(f"'{a}'", a) for a in ATTRS]
)


def _stats(key: str, approx: bool = False) -> str:
    entries = ", ".join(f"{{'variable': {n}, 'value': {v}}}" for n, v in _NUMERIC)
    return f"""WITH {PANEL_CTE},
{LABELS_CTE},
long AS (SELECT {key}, unnest([{entries}], recursive := true) FROM panel WHERE {key} IS NOT NULL)
SELECT {key}, variable, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY {key}, variable"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["read_country_codes"] = "SELECT row_id, ISO3, CountryCode FROM country_codes"
ORACLE_SQL["read_indicator_catalog"] = "SELECT row_id, ID, Description FROM indicator_catalog"
ORACLE_SQL["read_gravity"] = "SELECT row_id, " + ", ".join(
    f"{_tok(c)} AS {c}"
    for c in ("iso3_o", "iso3_d", "year", "country_id_o", "country_id_d") + ATTRS_ALL
) + " FROM gravity_pairs"
ORACLE_SQL["normalize_country_codes"] = _with(CLEAN_CODES_CTE) + " SELECT row_id, ISO3, CountryCode FROM clean_codes"
ORACLE_SQL["last_wins_lookup"] = _with(CLEAN_CODES_CTE) + " SELECT ISO3, CountryCode FROM user_map"
ORACLE_SQL["overlay_country_codes"] = _with(CLEAN_CODES_CTE) + " SELECT ISO3, CountryCode, source FROM codes"
ORACLE_SQL["prepare_country_codes"] = _with(CLEAN_CODES_CTE) + " SELECT ISO3, CountryCode FROM codes"
ORACLE_SQL["country_universe"] = _with(CLEAN_CODES_CTE) + """
SELECT DISTINCT upper(c) AS ISO3 FROM (
  SELECT ISO3 AS c FROM codes UNION ALL SELECT partnerISO FROM trade_flows WHERE partnerISO IS NOT NULL
) WHERE upper(c) <> 'ALL' AND c IS NOT NULL"""
ORACLE_SQL["resolve_reporters"] = _with(CLEAN_CODES_CTE) + """
SELECT r.ISO3, c.CountryCode FROM (SELECT DISTINCT upper(reporterISO) AS ISO3 FROM trade_flows WHERE reporterISO IS NOT NULL) r
LEFT JOIN codes c ON c.ISO3 = r.ISO3"""
ORACLE_SQL["unresolved_reporters"] = _with(CLEAN_CODES_CTE) + """
SELECT DISTINCT upper(reporterISO) AS ISO3 FROM trade_flows
WHERE reporterISO IS NOT NULL AND upper(reporterISO) NOT IN (SELECT ISO3 FROM codes)"""
ORACLE_SQL["sorted_keys"] = _with(CLEAN_CODES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY reporterCode) AS INTEGER) AS position, reporterCode
FROM (SELECT DISTINCT CountryCode AS reporterCode FROM codes WHERE CountryCode IS NOT NULL)"""
ORACLE_SQL["unknown_reporter_codes"] = _with(CLEAN_CODES_CTE) + """
SELECT reporterCode, reporterISO, count(*) AS rows FROM trade_flows
WHERE reporterCode IS NULL OR reporterCode NOT IN (SELECT CountryCode FROM codes WHERE CountryCode IS NOT NULL)
GROUP BY reporterCode, reporterISO"""
ORACLE_SQL["slice_grid"] = _with(CLEAN_CODES_CTE) + """
SELECT CAST(y AS INTEGER) AS year, reporterCode
FROM (SELECT DISTINCT CountryCode AS reporterCode FROM codes WHERE CountryCode IS NOT NULL), range(2000, 2024) t(y)"""

ORACLE_SQL["select_gravity_variables"] = "SELECT row_id, " + ", ".join(
    f"{_tok(c)} AS {c}" for c in ("iso3_o", "iso3_d", "comlang_off", "distw_harmonic", "contig")
) + " FROM gravity_pairs"
ORACLE_SQL["coerce_numeric"] = "SELECT row_id, " + ", ".join(
    f"{_tok(c)} AS {c}" for c in ("iso3_o", "iso3_d", "year")
) + ", " + ", ".join(f"{_num(_tok(a))} AS {a}" for a in ATTRS_ALL) + " FROM gravity_pairs"
ORACLE_SQL["canonical_pair"] = _with(_gravity_cte(ATTRS)) + " SELECT row_id, key_a, key_b FROM gk"
ORACLE_SQL["collapse_symmetric"] = _with(_gravity_cte(ATTRS)) + " SELECT key_a, key_b, distw_harmonic, contig, comlang_off FROM collapsed"
ORACLE_SQL["prepare_gravity"] = _with(_gravity_cte(ATTRS)) + " SELECT * FROM grav"
ORACLE_SQL["prepare_gravity_all"] = _with(_gravity_cte(ATTRS_ALL)) + " SELECT * FROM grav"
ORACLE_SQL["pair_key"] = """
SELECT reporterISO, partnerISO,
  CASE WHEN reporterISO IS NOT NULL AND partnerISO IS NOT NULL
       THEN least(reporterISO, partnerISO) || '-' || greatest(reporterISO, partnerISO) END AS pair_key
FROM trade_flows"""

ORACLE_SQL["normalize_indicator_keys"] = f"""
SELECT economy AS countryISO, CAST(replace(time, 'YR', '') AS INTEGER) AS Year, series, {_nonan('value')} AS value
FROM indicator_obs"""
ORACLE_SQL["scan_indicators"] = _with(CLEAN_CODES_CTE, SCAN_IND_CTE) + " SELECT * FROM scan"
ORACLE_SQL["pivot_indicators"] = _with(CLEAN_CODES_CTE, SCAN_IND_CTE) + f"""
SELECT economy, time, {_pivot_cols} FROM scan GROUP BY economy, time"""
ORACLE_SQL["prepare_indicators_coded"] = _with(CLEAN_CODES_CTE, IND_CTE) + " SELECT * FROM ind"
ORACLE_SQL["label_indicators"] = _with(LABELS_CTE) + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{s}' AS series, l{i} AS label FROM labels" for i, s in enumerate(SERIES)
) + ")"
ORACLE_SQL["indicator_variable_map"] = f"""
SELECT ID AS WB_Code, Description AS WB_Description FROM indicator_catalog WHERE ID IN ({_SER})"""

ORACLE_SQL["flatten_payloads"] = _with(FLAT_CTE) + " SELECT * FROM flat"
ORACLE_SQL["payload_quarantine"] = _with(PARSED_CTE) + " SELECT response_id, period, reporterCode, reason FROM parsed WHERE reason IS NOT NULL"
ORACLE_SQL["union_extracts"] = _with(EXTRACTS_CTE) + " SELECT * FROM extracts"
ORACLE_SQL["prepare_trade"] = _with(SELECTED_CTE) + " SELECT * FROM selected"
ORACLE_SQL["write_trade"] = ORACLE_SQL["prepare_trade"]
ORACLE_SQL["write_trade_by_year"] = _with(SELECTED_CTE) + f" SELECT *, {_whole('period')} AS file_year FROM selected"
ORACLE_SQL["scan_trade"] = _with(CLEAN_CODES_CTE) + f"""
SELECT {_landed} FROM trade_flows
WHERE {_whole('period')} BETWEEN 2000 AND 2023
  AND reporterCode IN (SELECT CountryCode FROM codes WHERE CountryCode IS NOT NULL) AND {_FILTERS}"""
ORACLE_SQL["filter_partners"] = _with(SELECTED_CTE) + " SELECT * FROM selected WHERE partnerISO IN (SELECT ISO3 FROM code_overrides)"
ORACLE_SQL["derive_year"] = f"SELECT period, {_whole('period')} AS year FROM trade_flows"
ORACLE_SQL["slice_coverage"] = _with(SELECTED_CTE) + f"""
, grid AS (SELECT CAST(y AS INTEGER) AS year, reporterCode
           FROM (SELECT DISTINCT CountryCode AS reporterCode FROM codes WHERE CountryCode IS NOT NULL), range(2000, 2024) t(y)),
counts AS (SELECT {_whole('period')} AS year, reporterCode, count(*) AS n FROM selected GROUP BY ALL)
SELECT g.year, g.reporterCode, coalesce(c.n, 0) AS records, CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM grid g LEFT JOIN counts c ON c.year = g.year AND c.reporterCode = g.reporterCode"""
ORACLE_SQL["attach_gravity"] = _with(SELECTED_CTE, _gravity_cte(ATTRS)) + f"""
SELECT {_whole('period')} AS year, {", ".join("t." + c for c in _rest)}, t.qtyUnit_code, t.qtyUnit_abbr,
       g.distw_harmonic, g.contig, g.comlang_off
FROM selected t LEFT JOIN grav g ON g.cepii_key = CASE WHEN t.reporterISO IS NOT NULL AND t.partnerISO IS NOT NULL
     THEN least(t.reporterISO, t.partnerISO) || '-' || greatest(t.reporterISO, t.partnerISO) END"""

ORACLE_SQL["indicator_gaps"] = _with(PANEL_CTE) + """
, need AS (
  SELECT 'reporter' AS role, reporterISO AS countryISO, year FROM panel WHERE reporterISO IS NOT NULL AND year IS NOT NULL
  UNION ALL
  SELECT 'partner', partnerISO, year FROM panel WHERE partnerISO IS NOT NULL AND year IS NOT NULL
)
SELECT role, countryISO, year, count(*) AS rows FROM need n
WHERE NOT EXISTS (SELECT 1 FROM ind i WHERE i.countryISO = n.countryISO AND i.Year = n.year)
GROUP BY role, countryISO, year"""
ORACLE_SQL["gravity_gaps"] = _with(PANEL_CTE) + """
, pairs AS (
  SELECT least(reporterISO, partnerISO) AS key_a, greatest(reporterISO, partnerISO) AS key_b
  FROM panel WHERE reporterISO IS NOT NULL AND partnerISO IS NOT NULL
)
SELECT key_a, key_b, count(*) AS rows FROM pairs
WHERE key_a || '-' || key_b NOT IN (SELECT cepii_key FROM grav)
GROUP BY key_a, key_b"""

ORACLE_SQL["yearly_reporters"] = _with(PANEL_CTE) + """
SELECT year, count(DISTINCT reporterISO) AS UniqueReporters FROM panel WHERE year IS NOT NULL GROUP BY year"""
ORACLE_SQL["country_year_matrix"] = _with(PANEL_CTE) + " SELECT reporterISO, " + ", ".join(
    f'count(*) FILTER (WHERE year = {y}) AS "{y}"' for y in range(2000, 2024)
) + " FROM panel WHERE reporterISO IS NOT NULL AND year IS NOT NULL GROUP BY reporterISO"
ORACLE_SQL["product_summary"] = _with(PANEL_CTE) + """
SELECT year, cmdCode, count(*) AS ObsCount FROM panel WHERE year IS NOT NULL AND cmdCode IS NOT NULL GROUP BY year, cmdCode"""
ORACLE_SQL["unique_combos_by_year"] = _with(PANEL_CTE) + """
SELECT year, count(*) AS Unique_ReporterPartnerCmd_Combos
FROM (SELECT DISTINCT year, reporterISO, partnerISO, cmdCode FROM panel WHERE year IS NOT NULL) GROUP BY year"""
ORACLE_SQL["numeric_columns"] = _with(LABELS_CTE) + " SELECT * FROM (" + " UNION ALL ".join(
    [f"SELECT '{n}' AS column_name, {p} AS position" for n, p in (("year", 1), ("quantity", 18), ("netWgt", 19), ("trade_value", 20))]
    + [f"SELECT l{i} || '_reporter', {25 + i} FROM labels" for i in range(9)]
    + [f"SELECT l{i} || '_partner', {34 + i} FROM labels" for i in range(9)]
    + [f"SELECT '{a}', {43 + i} FROM labels" for i, a in enumerate(ATTRS)]
) + ")"
ORACLE_SQL["stats_by_reporter"] = _stats("reporterISO")
ORACLE_SQL["stats_by_year"] = _stats("year")
ORACLE_SQL["stats_by_product"] = _stats("cmdCode")


def oracle_sql() -> dict[str, str]:
    """The statements by job name."""
    return dict(ORACLE_SQL)
