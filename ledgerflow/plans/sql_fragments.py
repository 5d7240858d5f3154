"""DuckDB SQL fragments shared by the oracle SQL of the queries.

The oracle SQL states what a query returns, independently of the Spark
plan, and runs in DuckDB over the input tables registered as views under
their names.  Rounding is done on integer cents so both engines agree exactly.
"""

from __future__ import annotations


def digits(x: str) -> str:
    """Digits of a text expression."""
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def normalized_cnpj(x: str) -> str:
    """Join form: drop one trailing .0, keep digits, pad to 14, never cut."""
    d = digits(f"regexp_replace({x}, '\\.0$', '')")
    return (f"(CASE WHEN {x} IS NULL OR regexp_matches({x}, '[eE][+-]?[0-9]') THEN NULL "
            f"WHEN {d} = '' THEN NULL "
            f"WHEN length({d}) < 14 THEN lpad({d}, 14, '0') ELSE {d} END)")


def padded_cnpj(x: str) -> str:
    """Load form: digits padded or cut to exactly 14."""
    return f"lpad({digits(x)}, 14, '0')"


def _check_sum(d: str, weights: list[int]) -> str:
    w = ", ".join(str(v) for v in weights)
    return (f"list_sum(list_transform(range(1, {len(weights) + 1}), "
            f"lambda i: TRY_CAST(substr({d}, i, 1) AS INTEGER) * ([{w}])[i]))")


def valid_cnpj(x: str) -> str:
    """Fourteen digits, not all equal, both mod-11 check digits right."""
    d = digits(x)
    s1 = _check_sum(d, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    s2 = _check_sum(d, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return (f"coalesce({x} IS NOT NULL AND length({d}) = 14 AND {d} <> repeat(substr({d}, 1, 1), 14) "
            f"AND TRY_CAST(substr({d}, 13, 1) AS INTEGER) = (CASE WHEN ({s1}) % 11 < 2 THEN 0 ELSE 11 - ({s1}) % 11 END) "
            f"AND TRY_CAST(substr({d}, 14, 1) AS INTEGER) = (CASE WHEN ({s2}) % 11 < 2 THEN 0 ELSE 11 - ({s2}) % 11 END), false)")


def half_away_div(total_cents: str, n: str) -> str:
    """Integer-cents quotient rounded half away from zero, as DECIMAL(18,2)."""
    t = f"CAST({total_cents} AS HUGEINT)"
    m = f"CAST({n} AS HUGEINT)"
    return (f"CAST(sign({t}) * ((2 * abs({t}) + {m}) // (2 * {m})) AS DECIMAL(38,0)) / 100")


def comma_money(x: str) -> str:
    """Brazilian money text: drop every dot, comma to dot, round to cents."""
    return f"CAST(replace(replace({x}, '.', ''), ',', '.') AS DECIMAL(18,2))"


def period_in_path(x: str) -> str:
    """First [1-4]T<yyyy> in the last path segment, else null."""
    seg = f"regexp_extract({x}, '([^/]*)$', 1)"
    return f"nullif(regexp_extract({seg}, '([1-4]T[0-9]{{4}})', 1), '')"


FACTS_CTE = f"""facts AS (
  SELECT {normalized_cnpj('cnpj')} AS cnpj,
         razao_social AS legal_name,
         CAST(substr(trimestre, 3, 4) AS INTEGER) AS year,
         CAST(substr(trimestre, 1, 1) AS INTEGER) AS quarter,
         CAST(valor_despesas AS DECIMAL(15,2)) AS amount
  FROM expense_staging
  WHERE valor_despesas IS NOT NULL
    AND regexp_full_match(trimestre, '[1-4]T[0-9]{{4}}')
    AND razao_social IS NOT NULL
    AND {normalized_cnpj('cnpj')} IS NOT NULL)"""

VALIDATED_CTE = f"""validated AS (
  SELECT cnpj, razao_social, trimestre, ano, CAST(valor_despesas AS DECIMAL(15,2)) AS amount
  FROM expense_staging
  WHERE razao_social IS NOT NULL AND regexp_matches(razao_social, '[^\\s]')
    AND coalesce(CAST(valor_despesas AS DECIMAL(15,2)) > 0, false)
    AND {valid_cnpj('cnpj')})"""

DEDUP_REGISTRY_CTE = f"""registry_keyed AS (
  SELECT {normalized_cnpj('cnpj')} AS cnpj, registro_operadora, razao_social, modalidade, uf,
         TRY_CAST(trim(registro_operadora) AS BIGINT) AS id_num
  FROM operator_registry),
dedup AS (
  SELECT cnpj, registro_operadora, razao_social, modalidade, uf FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY id_num ASC NULLS LAST,
             razao_social ASC NULLS FIRST, modalidade ASC NULLS FIRST, uf ASC NULLS FIRST) AS rn
    FROM registry_keyed WHERE cnpj IS NOT NULL) WHERE rn = 1)"""

ENRICHED_CTE = f"""{VALIDATED_CTE},
{DEDUP_REGISTRY_CTE},
enriched AS (
  SELECT {normalized_cnpj('v.cnpj')} AS cnpj, v.razao_social, v.trimestre, v.ano, v.amount,
         d.registro_operadora AS registry_id, d.modalidade AS modality, d.uf AS state
  FROM validated v LEFT JOIN dedup d ON {normalized_cnpj('v.cnpj')} = d.cnpj)"""

AGGREGATED_CTE = f"""{ENRICHED_CTE},
aggregated AS (
  SELECT razao_social AS legal_name, state,
         CAST(sum(amount) AS DECIMAL(18,2)) AS total,
         CAST({half_away_div('sum(amount) * 100', 'count(amount)')} AS DECIMAL(18,2)) AS mean,
         CAST(round(stddev_samp(amount), 2) AS DECIMAL(18,2)) AS stddev
  FROM enriched WHERE razao_social IS NOT NULL AND state IS NOT NULL
  GROUP BY razao_social, state)"""

KEYWORD_MATCH = "regexp_matches(nfc_normalize(descricao), '(?i)(evento|sinistro)')"

CLAIMS_CTE = f"""claims AS (SELECT *, {period_in_path('source_file')} AS period,
  substr({period_in_path('source_file')}, 3, 4) AS year FROM ledger_lines WHERE coalesce({KEYWORD_MATCH}, false))"""

CONSOLIDATED_CTE = f"""{CLAIMS_CTE},
consolidated AS (
  SELECT r.cnpj, r.razao_social AS legal_name, c.period, c.year,
         CAST(coalesce(sum({comma_money('c.vl_saldo_final')}), 0) AS DECIMAL(18,2)) AS amount
  FROM claims c LEFT JOIN operator_registry r ON c.reg_ans = r.registro_operadora
  GROUP BY r.cnpj, r.razao_social, c.period, c.year)"""
