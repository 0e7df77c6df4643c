"""Expected results as SQL (DuckDB dialect) over the landed tables, for checking the Spark jobs.

Each constant is a complete query whose result must equal the Spark job of the
same purpose.  They restate the rules in plain SQL -- JSON decoding, window
ranking and DuckDB's own ``ASOF`` join -- so they are an independent check of
the distributed formulations (map-side dedup, calendar-bounded as-of windows).
"""

# A decimal number written as text (the only payload values that count).
_DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Unicode white space, as an RE2 character class.
_WS_RE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '{_DECIMAL_RE}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _whole(expr: str) -> str:
    d = _num(expr)
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


PAYLOAD_QUOTE_ROWS_SQL = f"""
WITH decoded AS (
  SELECT ticker, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM quote_payloads
), series AS (
  SELECT ticker, fetched_at, json_extract(j, '$."Time Series (Daily)"') AS s
  FROM decoded WHERE json_type(j, '$."Time Series (Daily)"') = 'OBJECT'
), days AS (
  SELECT ticker, fetched_at, s, unnest(json_keys(s)) AS day FROM series
), fields AS (
  SELECT ticker, fetched_at, day,
         json_extract_string(s, '$."' || day || '"."1. open"') AS o,
         json_extract_string(s, '$."' || day || '"."2. high"') AS h,
         json_extract_string(s, '$."' || day || '"."3. low"') AS l,
         json_extract_string(s, '$."' || day || '"."4. close"') AS c,
         json_extract_string(s, '$."' || day || '"."5. volume"') AS v
  FROM days
)
SELECT ticker, fetched_at,
       CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(day AS DATE) END AS quote_date,
       {_num('o')} AS open, {_num('h')} AS high, {_num('l')} AS low, {_num('c')} AS close, {_whole('v')} AS volume
FROM fields
"""

MERGED_QUOTES_SQL = f"""
WITH parsed AS ({PAYLOAD_QUOTE_ROWS_SQL}),
bars AS (
  SELECT ticker, quote_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, 0 AS src, loaded_at AS seen_at
  FROM quote_bars
), payload AS (
  SELECT ticker, quote_date, open, high, low, close, volume, 1 AS src, fetched_at AS seen_at FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, quote_date ORDER BY src, seen_at, close IS NULL, close DESC, open, high, low, volume) AS rn
  FROM (SELECT * FROM bars UNION ALL SELECT * FROM payload)
  WHERE ticker IS NOT NULL AND quote_date IS NOT NULL
)
SELECT ticker, quote_date, open, high, low, close, volume FROM ranked WHERE rn = 1
"""

UNIVERSE_QUOTES_SQL = f"""
SELECT * FROM ({MERGED_QUOTES_SQL}) WHERE ticker IN (SELECT ticker FROM study_universe)
"""

STACKED_QUOTE_BATCHES_SQL = f"""
SELECT ticker, quote_date, open, high, low, close, volume, loaded_at, CAST(NULL AS TIMESTAMPTZ) AS fetched_at FROM quote_bars
UNION ALL
SELECT ticker, quote_date, open, high, low, close, volume, CAST(NULL AS TIMESTAMPTZ) AS loaded_at, fetched_at
FROM ({PAYLOAD_QUOTE_ROWS_SQL})
"""

QUOTES_TO_APPEND_SQL = f"""
WITH parsed AS ({PAYLOAD_QUOTE_ROWS_SQL}),
stored AS (SELECT DISTINCT ticker, quote_date FROM quote_bars),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, quote_date ORDER BY fetched_at, close IS NULL, close DESC, open, high, low, volume) AS rn
  FROM parsed WHERE ticker IS NOT NULL AND quote_date IS NOT NULL
)
SELECT ticker, quote_date, open, high, low, close, volume FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.ticker = r.ticker AND s.quote_date = r.quote_date)
UNION ALL
SELECT ticker, quote_date, open, high, low, close, volume FROM parsed WHERE ticker IS NULL OR quote_date IS NULL
"""

_COMPANY_FIELDS = [
    ("Symbol", "ticker"), ("AssetType", "asset_type"), ("Name", "name"), ("Description", "description"),
    ("CIK", "raw_cik"), ("Exchange", "exchange"), ("Currency", "currency"), ("Country", "country"),
    ("Sector", "sector"), ("Industry", "industry"), ("Address", "address"), ("FiscalYearEnd", "fiscal_year_end"),
]
_COMPANY_OUT = "ticker, asset_type, name, description, cik, exchange, currency, country, sector, industry, address, fiscal_year_end"

PARSED_COMPANIES_SQL = f"""
WITH decoded AS (
  SELECT fetched_at, body, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM company_payloads WHERE http_status = 200
), fields AS (
  SELECT {", ".join(f"json_extract_string(j, '$.{f}') AS {c}" for f, c in _COMPANY_FIELDS)}, fetched_at, body
  FROM decoded WHERE json_extract_string(j, '$.Symbol') IS NOT NULL
)
SELECT *, CASE WHEN length(raw_cik) < 10 THEN lpad(raw_cik, 10, '0') ELSE raw_cik END AS cik FROM fields
"""

COMPANY_PAYLOAD_ROWS_SQL = f"SELECT {_COMPANY_OUT}, fetched_at FROM ({PARSED_COMPANIES_SQL})"

_LIMITS = {"ticker": 30, "asset_type": 50, "name": 50, "cik": 20, "exchange": 50, "currency": 10, "country": 50,
           "sector": 200, "industry": 200, "address": 200, "fiscal_year_end": 20}

COMPANIES_SQL = f"""
WITH parsed AS ({PARSED_COMPANIES_SQL}),
valid AS (
  SELECT * FROM parsed
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _COMPANY_OUT.split(", "))}
    AND {" AND ".join(f"length({c}) <= {n}" for c, n in _LIMITS.items())}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, body) AS rn FROM valid
)
SELECT {_COMPANY_OUT} FROM ranked WHERE rn = 1
"""

CIK_TO_TICKER_SQL = f"""
SELECT cik, max(ticker) AS ticker FROM ({COMPANIES_SQL})
WHERE ticker IN (SELECT ticker FROM study_universe) GROUP BY cik
"""

_LINE_BREAKS_RE = "[\\n\\x0B\\f\\x1C\\x1D\\x1E\\x{85}\\x{2028}\\x{2029}]"

REPORTS_SQL = f"""
WITH files AS (
  SELECT path, modified_at, regexp_replace(content, '\\r\\n?', chr(10), 'g') AS content,
         regexp_extract(path, '[^/]*$') AS file_name
  FROM filing_files WHERE ends_with(regexp_extract(path, '[^/]*$'), '.txt')
), lines AS (
  SELECT path, unnest(string_split_regex(content, '{_LINE_BREAKS_RE}')) AS line,
         generate_subscripts(string_split_regex(content, '{_LINE_BREAKS_RE}'), 1) AS pos
  FROM files
), tagged AS (
  SELECT path, pos,
         CASE WHEN contains(line, 'CONFORMED SUBMISSION TYPE:') THEN 'report_type'
              WHEN contains(line, 'FILED AS OF DATE:') THEN 'filed_text'
              WHEN contains(line, 'CONFORMED PERIOD OF REPORT:') THEN 'period_text' END AS field,
         regexp_replace(split_part(line, ':', 2), '^{_WS_RE}+|{_WS_RE}+$', '', 'g') AS value
  FROM lines
), headers AS (
  SELECT path,
         arg_max(value, pos) FILTER (WHERE field = 'report_type') AS report_type,
         arg_max(value, pos) FILTER (WHERE field = 'filed_text') AS filed_text,
         arg_max(value, pos) FILTER (WHERE field = 'period_text') AS period_text
  FROM tagged GROUP BY path
), dated AS (
  SELECT f.path, f.modified_at, f.file_name, f.content, h.report_type,
         CASE WHEN regexp_full_match(h.filed_text, '[0-9]{{8}}') THEN CAST(try_strptime(h.filed_text, '%Y%m%d') AS DATE) END AS publication_date,
         CASE WHEN regexp_full_match(h.period_text, '[0-9]{{8}}') THEN CAST(try_strptime(h.period_text, '%Y%m%d') AS DATE) END AS report_date
  FROM files f LEFT JOIN headers h USING (path)
), lookup AS ({CIK_TO_TICKER_SQL}),
candidates AS (
  SELECT d.*, l.ticker FROM dated d JOIN lookup l ON length(l.cik) >= 10 AND contains(d.file_name, l.cik)
), valid AS (
  SELECT * FROM candidates
  WHERE ticker IS NOT NULL AND report_type IS NOT NULL AND publication_date IS NOT NULL AND report_date IS NOT NULL
    AND length(report_type) <= 10 AND length(ticker) <= 20
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, report_type, publication_date, report_date ORDER BY modified_at, path) AS rn
  FROM valid
)
SELECT ticker, report_type, publication_date, report_date, content AS full_content FROM ranked WHERE rn = 1
"""

PRICE_PANEL_SQL = f"""
WITH reports AS ({REPORTS_SQL}), quotes AS ({MERGED_QUOTES_SQL}),
b AS (
  SELECT r.*, q.close AS close_day_before FROM reports r
  ASOF LEFT JOIN quotes q ON r.ticker = q.ticker AND r.publication_date > q.quote_date
), a1 AS (
  SELECT b.*, q.close AS close_day_after_1 FROM b
  ASOF LEFT JOIN quotes q ON b.ticker = q.ticker AND b.publication_date < q.quote_date
), a3 AS (
  SELECT a1.*, q.close AS close_day_after_3 FROM a1
  ASOF LEFT JOIN quotes q ON a1.ticker = q.ticker AND a1.publication_date + 3 < q.quote_date
), a10 AS (
  SELECT a3.*, q.close AS close_day_after_10 FROM a3
  ASOF LEFT JOIN quotes q ON a3.ticker = q.ticker AND a3.publication_date + 10 < q.quote_date
), a30 AS (
  SELECT a10.*, q.close AS close_day_after_30 FROM a10
  ASOF LEFT JOIN quotes q ON a10.ticker = q.ticker AND a10.publication_date + 30 < q.quote_date
)
SELECT ticker, report_type, publication_date, report_date, full_content,
       close_day_before, close_day_after_1, close_day_after_3, close_day_after_10, close_day_after_30
FROM a30
"""


def _up(after: str) -> str:
    return f"CASE WHEN {after} / nullif(close_day_before, 0) > 1 THEN 1 ELSE 0 END"


def _band(after: str) -> str:
    r = f"({after} / nullif(close_day_before, 0) - 1)"
    return f"CASE WHEN {r} > 0.005 THEN 1 WHEN {r} < -0.005 THEN -1 ELSE 0 END"


_H = [1, 3, 10, 30]
_KEY = "ticker, report_type, publication_date, report_date"
_CLOSES = "close_day_before, " + ", ".join(f"close_day_after_{h}" for h in _H)

DIRECTION_LABELS_SQL = f"SELECT {_KEY}, " + ", ".join(f"{_up(f'close_day_after_{h}')} AS target_{h}" for h in _H) + f" FROM ({PRICE_PANEL_SQL})"
DEADBAND_LABELS_SQL = f"SELECT {_KEY}, " + ", ".join(f"{_band(f'close_day_after_{h}')} AS target_{h}_p" for h in _H) + f" FROM ({PRICE_PANEL_SQL})"
PRICED_REPORTS_SQL = f"SELECT {_KEY}, {_CLOSES} FROM ({PRICE_PANEL_SQL}) WHERE close_day_before IS NOT NULL"
LABELLED_PANEL_SQL = (
    f"SELECT {_KEY}, {_CLOSES}, "
    + ", ".join(f"{_up(f'close_day_after_{h}')} AS target_{h}" for h in _H) + ", "
    + ", ".join(f"{_band(f'close_day_after_{h}')} AS target_{h}_p" for h in _H)
    + f" FROM ({PRICE_PANEL_SQL}) WHERE close_day_before IS NOT NULL"
)

LABEL_AGREEMENT_SQL = (
    "SELECT report_type, horizon, target, target_p, count(*) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT report_type, {h} AS horizon, target_{h} AS target, target_{h}_p AS target_p FROM ({LABELLED_PANEL_SQL})" for h in _H
    )
    + ") GROUP BY report_type, horizon, target, target_p"
)
