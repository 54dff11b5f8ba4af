"""DuckDB SQL stating what the jobs in :mod:`tradeloom.plans.research` return.

Written independently of the Spark code, as tests of it. The model fits have no
statement; tests hold them against the equations they must solve.
"""

from __future__ import annotations

from tradeloom.plans.jobs_sql import (
    ATTRS,
    CLEAN_CODES_CTE,
    EXTRACTS_CTE,
    IND_CTE,
    SELECTED_CTE,
    _gravity_cte,
    _whole,
)

_KEY = (
    "year, typeCode, freqCode, reporterCode, flowCode, partnerCode, partner2Code, clCode, cmdCode, customsCode, motCode"
)
_VALUES = "reporterISO, partnerISO, quantity, netWgt, trade_value"
_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in ("fetched_at", "trade_value", "quantity", "netWgt", "reporterISO", "partnerISO"))


def _current(name: str, source: str, where: str = "true") -> str:
    """The current row of every record in ``source``."""
    return f"""
{name} AS (
  SELECT {_KEY}, {_VALUES}, fetched_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_NEWEST}) AS place,
              count(DISTINCT fetched_at) OVER (PARTITION BY {_KEY}) AS versions
    FROM {source} WHERE {where})
  WHERE place = 1
)"""


DATED_CTE = f"""
{EXTRACTS_CTE},
dated AS (
  SELECT {_whole('period')} AS year, * FROM extracts WHERE fetched_at IS NOT NULL
  UNION ALL
  SELECT {_whole('f.period')} AS year, f.period, typeCode, freqCode, f.reporterCode, reporterISO, NULL, flowCode, partnerCode,
         partnerISO, NULL, partner2Code, clCode, cmdCode, NULL, customsCode, motCode, NULL,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END, NULL,
         CASE WHEN isnan(trade_value) THEN NULL ELSE trade_value END, isReported, requested_at, qtyUnit_code, qtyUnit_abbr
  FROM flat f JOIN trade_responses r USING (response_id)
)"""

_GOODS = (
    "typeCode = 'C' AND freqCode = 'A' AND clCode = 'HS' AND partner2Code = '0' AND customsCode = 'C00' "
    "AND motCode = '0' AND length(cmdCode) = 2 AND year BETWEEN 2000 AND 2023"
)
CURRENT_CTE = f"""{DATED_CTE},
{_current('current_rows', 'dated', 'year IS NOT NULL')},
goods AS (SELECT * FROM current_rows WHERE {_GOODS})"""
_COUNTRIES = "reporterCode IS NOT NULL AND partnerCode NOT IN ('0', '899')"

CURRENT_TRADE_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current_rows"

MIRROR_TRADE_SQL = f"""WITH {CURRENT_CTE},
i AS (SELECT year, reporterCode AS importerCode, partnerCode AS exporterCode, cmdCode, trade_value, true AS seen FROM goods WHERE flowCode = 'M' AND {_COUNTRIES}),
e AS (SELECT year, partnerCode AS importerCode, reporterCode AS exporterCode, cmdCode, trade_value, true AS seen FROM goods WHERE flowCode = 'X' AND {_COUNTRIES})
SELECT year, importerCode, exporterCode, cmdCode, i.trade_value AS import_value, e.trade_value AS export_value,
       CASE WHEN i.seen AND e.seen THEN 'both' WHEN i.seen THEN 'importer' ELSE 'exporter' END AS reported_by,
       i.trade_value - e.trade_value AS gap
FROM i FULL OUTER JOIN e USING (year, importerCode, exporterCode, cmdCode)"""

EXPORT_SPECIALISATION_SQL = f"""WITH {CURRENT_CTE},
x AS (SELECT year, reporterCode, cmdCode, coalesce(sum(trade_value), 0) AS exports FROM goods
      WHERE flowCode = 'X' AND reporterCode IS NOT NULL AND partnerCode IS DISTINCT FROM '0' GROUP BY ALL),
r AS (SELECT year, reporterCode, sum(exports) AS own FROM x GROUP BY ALL),
p AS (SELECT year, cmdCode, sum(exports) AS product FROM x GROUP BY ALL),
w AS (SELECT year, sum(exports) AS world FROM x GROUP BY ALL)
SELECT year, reporterCode, cmdCode, exports,
       exports / nullif(own, 0) / nullif(product / nullif(world, 0), 0) AS advantage
FROM x JOIN r USING (year, reporterCode) JOIN p USING (year, cmdCode) JOIN w USING (year)"""

TRADE_MARGINS_SQL = f"""WITH {CURRENT_CTE},
m AS (SELECT year, reporterCode, partnerCode, cmdCode, trade_value AS v FROM goods WHERE flowCode = 'M' AND trade_value > 0 AND {_COUNTRIES}),
before AS (SELECT year + 1 AS year, reporterCode, partnerCode, cmdCode, v FROM m),
both_years AS (SELECT DISTINCT year, reporterCode FROM m INTERSECT SELECT DISTINCT year, reporterCode FROM before),
links AS (SELECT year, reporterCode, m.v AS now, b.v AS earlier FROM m FULL OUTER JOIN before b USING (year, reporterCode, partnerCode, cmdCode))
SELECT year, reporterCode, count(*) FILTER (WHERE earlier IS NULL) AS new_links, count(*) FILTER (WHERE now IS NULL) AS ended_links,
       count(now + earlier) AS kept_links, coalesce(sum(now) FILTER (WHERE earlier IS NULL), 0) AS new_value,
       coalesce(sum(earlier) FILTER (WHERE now IS NULL), 0) AS ended_value, coalesce(sum(now - earlier), 0) AS kept_change
FROM links JOIN both_years USING (year, reporterCode) GROUP BY year, reporterCode"""

TRADE_VINTAGES_SQL = f"WITH {DATED_CTE}" + "".join(
    f",\n{_current(f'known_{v}', 'dated', f'year IS NOT NULL AND year(fetched_at) <= {v}')}" for v in range(2019, 2025)
) + " UNION ALL ".join(
    f"""
SELECT {v} AS vintage, year, reporterCode, count(*) AS records, coalesce(sum(trade_value), 0) AS imports FROM known_{v}
WHERE flowCode = 'M' AND {_GOODS} AND reporterCode IS NOT NULL AND partnerCode IS DISTINCT FROM '0' GROUP BY year, reporterCode"""
    for v in range(2019, 2025)
)

GRAVITY_DATASET_SQL = f"""WITH {CURRENT_CTE},
{CLEAN_CODES_CTE},
{IND_CTE},
{_gravity_cte(ATTRS)},
t AS (SELECT * FROM goods WHERE flowCode = 'M' AND reporterCode IN (SELECT CountryCode FROM codes)),
grid AS (SELECT year, importer, ISO3 AS exporter FROM (SELECT DISTINCT year, reporterISO AS importer FROM t WHERE reporterISO IS NOT NULL)
         JOIN codes ON ISO3 <> importer),
f AS (SELECT year, reporterISO AS importer, partnerISO AS exporter, sum(trade_value) AS v FROM t GROUP BY ALL)
SELECT year, importer, exporter, coalesce(v, 0) AS imports, a.NY_GDP_MKTP_CD AS gdp_importer, b.NY_GDP_MKTP_CD AS gdp_exporter, {", ".join(ATTRS)}
FROM grid LEFT JOIN f USING (year, importer, exporter)
LEFT JOIN ind a ON a.countryISO = importer AND a.Year = grid.year
LEFT JOIN ind b ON b.countryISO = exporter AND b.Year = grid.year
LEFT JOIN grav ON cepii_key = least(importer, exporter) || '-' || greatest(importer, exporter)"""

REFRESH_TRADE_SQL = f"""WITH {SELECTED_CTE},
earlier AS (SELECT *, {_whole('period')} AS y FROM selected WHERE fetched_at IS NOT NULL),
landed AS (
  SELECT f.*, requested_at, {_whole('f.period')} AS y FROM flat f JOIN trade_responses r USING (response_id)
  WHERE typeCode = 'C' AND freqCode = 'A' AND clCode = 'HS' AND flowCode = 'M' AND partner2Code = '0' AND customsCode = 'C00'
    AND motCode = '0' AND length(cmdCode) = 2 AND {_whole('f.period')} BETWEEN 2000 AND 2023
    AND f.reporterCode IN (SELECT CountryCode FROM codes)
),
newest AS (
  SELECT * FROM landed QUALIFY rank() OVER (PARTITION BY y, reporterCode ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT * EXCLUDE (y) FROM earlier WHERE (y, reporterCode) NOT IN (SELECT (y, reporterCode) FROM newest)
UNION ALL
SELECT period, typeCode, freqCode, reporterCode, reporterISO, NULL, flowCode, partnerCode, partnerISO, NULL, partner2Code,
       clCode, cmdCode, NULL, customsCode, motCode, NULL, quantity, NULL, trade_value, isReported, NULL, qtyUnit_code, qtyUnit_abbr
FROM newest"""

#: The statements by job name.
STATEMENTS = {
    "current_trade": CURRENT_TRADE_SQL,
    "mirror_trade": MIRROR_TRADE_SQL,
    "export_specialisation": EXPORT_SPECIALISATION_SQL,
    "trade_margins": TRADE_MARGINS_SQL,
    "trade_vintages": TRADE_VINTAGES_SQL,
    "gravity_dataset": GRAVITY_DATASET_SQL,
    "refresh_trade": REFRESH_TRADE_SQL,
}
